"""Operational audits of the warehouse tables and the raw log uploads.

All of them are aggregates planned as partial + final aggregation, so a key
holding a large share of the rows (one very busy ticket, a day loaded many
times) is collapsed map-side before any shuffle. Nothing here joins pairs of
rows within a group or broadcasts data whose size grows with the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions import file_day, minutes_between
from casewise.operators.log_records import record_pieces

RAW_LOG_PREFIX = "support-logs/raw/"


def daily_ticket_volume(tickets: DataFrame) -> DataFrame:
    """Per creation date: created rows and rows with status exactly Open, Resolved, Escalated."""
    return (tickets.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count("*").alias("created"),
                 F.count_if(F.col("status") == "Open").alias("open_count"),
                 F.count_if(F.col("status") == "Resolved").alias("resolved_count"),
                 F.count_if(F.col("status") == "Escalated").alias("escalated_count"))
            .orderBy("day"))


def _calendar(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def ticket_backlog_by_day(tickets: DataFrame, start: dt.date = dt.date(2025, 4, 1),
                          end: dt.date = dt.date(2025, 6, 30), by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct tickets open at the end of each day from ``start`` to ``end`` (per ``by`` group).

    A row covers the days from its creation date through the day before its
    resolution date (open-ended while unresolved). Each row's covered days are
    clipped to the period and, per (group, ticket, first day), only the longest
    coverage is kept: after that partial aggregate a ticket has at most one row
    per day of the period, however many rows it had. Each ticket's coverage is
    then merged into disjoint runs, which become +1/-1 changes on their first
    and after-last days; a running sum over each group's calendar gives the
    backlog. No ticket-by-day pairs are generated. With ``by`` (for example
    ``("agent",)``) every group with rows gets every day of the period; NULL
    is a group of its own.
    """
    keys = [*by, "ticket_id"]
    first = F.greatest(F.to_date("created_at"), F.lit(start))
    last = F.least(F.coalesce(F.date_sub(F.to_date("resolved_at"), 1), F.lit(end)), F.lit(end))
    valid = tickets.where(F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull())
    spans = (valid.select(*keys, first.alias("s"), last.alias("e"))
             .where(F.col("s") <= F.col("e"))
             .groupBy(*keys, "s").agg(F.max("e").alias("e")))
    w = Window.partitionBy(*keys).orderBy("s")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = (spans.withColumn("starts_run", F.when(reach.isNull() | (F.col("s") > F.date_add(reach, 1)), 1)
                             .otherwise(0))
            .withColumn("run", F.sum("starts_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "run").agg(F.min("s").alias("s"), F.max("e").alias("e")))
    changes = (runs.select(*by, F.inline(F.array(
                    F.struct(F.col("s").alias("day"), F.lit(1).alias("delta")),
                    F.struct(F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta")))))
               .groupBy(*by, "day").agg(F.sum("delta").alias("delta")))
    if by:
        calendar = valid.select(*by).distinct().select(
            *by, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
        renamed = changes.select(*[F.col(c).alias(f"_c_{c}") for c in by], F.col("day").alias("_c_day"), "delta")
        cond = F.col("day") == F.col("_c_day")
        for c in by:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
        joined = calendar.join(renamed, cond, "left").select(*by, "day", "delta")
    else:
        joined = _calendar(tickets.sparkSession, start, end).join(changes, "day", "left")
    order = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(*by, "day", F.coalesce(F.sum(F.coalesce("delta", F.lit(0))).over(order), F.lit(0))
                         .cast("long").alias("backlog"))


def agent_backlog_by_day(tickets: DataFrame, start: dt.date = dt.date(2025, 4, 1),
                         end: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Per agent value and day of the period: distinct tickets open at day end on that agent's rows."""
    return ticket_backlog_by_day(tickets, start, end, by=("agent",))


def _copies_by_day(df: DataFrame, day: Column, table_name: str) -> DataFrame:
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (per_row.groupBy(day.alias("day"))
            .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), "day", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_copies")))


def duplicate_rows_by_day(logs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per table and day: rows, distinct rows (NULLs equal), and the extra copies."""
    return (_copies_by_day(logs, F.to_date("timestamp"), "support_logs")
            .unionByName(_copies_by_day(tickets, F.to_date("created_at"), "support_tickets")))


def late_log_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that arrived after the day following their file day, with days_late."""
    fday = file_day(F.col("object_key"))
    late = (F.datediff(F.to_date("uploaded_at"), fday) - 1).cast("int")
    return (uploads.select("file_id", "object_key", fday.alias("file_day"), "uploaded_at",
                           late.alias("days_late"))
            .where(F.col("days_late") >= 1))


def log_host(key: Column, raw_prefix: str = RAW_LOG_PREFIX) -> Column:
    """The path between the raw prefix and the file name ('' if there is none)."""
    rest = F.when(key.startswith(raw_prefix), F.substring(key, len(raw_prefix) + 1, 1 << 30))
    return F.when(F.instr(rest, "/") > 0,
                  F.regexp_replace(rest, r"/[^/]*$", ""))


def missing_log_days(uploads: DataFrame, start: dt.date = dt.date(2025, 6, 1),
                     end: dt.date = dt.date(2025, 7, 31)) -> DataFrame:
    """(host, day) of the period with no upload for that host and day, by host then day.

    Every host's calendar comes from a generator over the distinct hosts, so
    the work is hosts x days, the size of the answer's domain; the present
    (host, day) pairs are removed by an anti-join.
    """
    keyed = uploads.select(log_host(F.col("object_key")).alias("host"),
                           file_day(F.col("object_key")).alias("day")).where(F.col("host").isNotNull())
    present = keyed.where(F.col("day").isNotNull()).distinct()
    hosts = keyed.select("host").distinct()
    expected = hosts.select("host", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return expected.join(present, ["host", "day"], "left_anti").orderBy("host", "day")


def repeated_ticket_ids(tickets: DataFrame) -> DataFrame:
    """Ticket ids with two or more rows: rows and versions (distinct rows, NULLs equal)."""
    per_row = (tickets.where(F.col("ticket_id").isNotNull())
               .groupBy(*tickets.columns).agg(F.count("*").alias("copies")))
    return (per_row.groupBy("ticket_id")
            .agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
            .where(F.col("rows") >= 2))


def tickets_with_log_activity(tickets: DataFrame, logs: DataFrame) -> DataFrame:
    """Per distinct ticket id: log_rows, error_rows (level 'ERROR'), avg_response_time.

    Log rows are aggregated per ticket before the join (the partial aggregate
    absorbs a ticket that holds a large share of all log rows), so the join
    matches at most one row per key on each side.
    """
    ids = tickets.where(F.col("ticket_id").isNotNull()).select("ticket_id").distinct()
    activity = (logs.where(F.col("ticket_id").isNotNull())
                .groupBy("ticket_id")
                .agg(F.count("*").alias("log_rows"),
                     F.count_if(F.col("log_level") == "ERROR").alias("error_rows"),
                     F.avg("response_time").alias("avg_response_time")))
    return (ids.join(activity, "ticket_id", "left")
            .select("ticket_id",
                    F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"),
                    F.coalesce("error_rows", F.lit(0)).cast("long").alias("error_rows"),
                    "avg_response_time"))


def response_time_percentiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact count n and approximate p50, p95, p99 of response_time.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so no group is ever sorted in one task; its
    rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (logs.where(F.col("timestamp").isNotNull() & F.col("response_time").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("day", "n",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p95"),
                    F.col("q")[2].cast("long").alias("p99")))


def component_latency_trend(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day and component: rows with a response time, approximate p50 and p95 response time."""
    q = F.percentile_approx("response_time", [0.5, 0.95], accuracy)
    return (logs.where(F.col("timestamp").isNotNull() & F.col("response_time").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"), "component")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("day", "component", "n",
                    F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95")))


def approx_distinct_sessions(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: approximate distinct session ids and ticket ids (HyperLogLog++)."""
    return (logs.where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("session_id", rsd).alias("sessions"),
                 F.approx_count_distinct("ticket_id", rsd).alias("tickets")))


def error_rate_by_component(logs: DataFrame) -> DataFrame:
    """Per day and component: rows, error-flagged rows, ERROR-level rows and the flagged share.

    The flag and the level are counted separately, since they disagree on
    some rows; which service degrades first shows in the flagged share.
    """
    return (logs.where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"), "component")
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("error")).alias("flagged"),
                 F.count_if(F.col("log_level") == "ERROR").alias("error_level"))
            .withColumn("flagged_share", F.col("flagged") / F.col("rows")))


def resolution_time_percentiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per issue category and priority: resolved rows and approximate p50 / p90 minutes.

    Over rows with status 'Resolved' and a resolution time, minutes counted as
    minute boundaries crossed. Quantile summaries merge map-side, so no group
    is sorted in one task.
    """
    minutes = minutes_between(F.col("created_at"), F.col("resolved_at"))
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (tickets.where((F.col("status") == "Resolved") & F.col("resolved_at").isNotNull()
                          & F.col("created_at").isNotNull())
            .groupBy("issue_category", "priority")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("issue_category", "priority", "n",
                    F.col("q")[0].cast("long").alias("p50_minutes"),
                    F.col("q")[1].cast("long").alias("p90_minutes")))


def session_activity(logs: DataFrame) -> DataFrame:
    """Per non-NULL session id: first and last log time, requests, and calendar days spanned.

    Min, max and count are partial aggregates, so a session holding a large
    share of the rows is collapsed map-side.
    """
    return (logs.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count("*").alias("requests"))
            .withColumn("days_spanned",
                        (F.datediff(F.to_date("last_seen"), F.to_date("first_seen")) + 1).cast("int")))


def log_day_reconciliation(uploads: DataFrame, cleaned: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per file day: latest uploads, their raw records, their cleaned rows, and warehouse rows of that day.

    ``uploads`` are the latest upload per key (object_key, content), ``cleaned``
    the cleaned rows with ``source_file``, ``warehouse`` the loaded log table.
    Each side is reduced to one row per day before the full outer join, so
    the join is as small as the number of days.
    """
    files = (uploads.select(file_day(F.col("object_key")).alias("day"),
                            F.size(record_pieces(F.col("content"))).alias("pieces"))
             .groupBy("day").agg(F.count("*").alias("files"), F.sum("pieces").alias("raw_records")))
    clean = (cleaned.select(file_day(F.col("source_file")).alias("day"))
             .groupBy("day").agg(F.count("*").alias("cleaned_rows")))
    loaded = (warehouse.select(F.to_date("timestamp").alias("day"))
              .groupBy("day").agg(F.count("*").alias("warehouse_rows")))
    joined = files
    for other in (clean, loaded):  # files and rows without a day belong together
        other = other.withColumnRenamed("day", "other_day")
        joined = (joined.join(other, F.col("day").eqNullSafe(F.col("other_day")), "full_outer")
                  .withColumn("day", F.coalesce("day", "other_day")).drop("other_day"))
    return joined.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                  for c in ("files", "raw_records", "cleaned_rows", "warehouse_rows")])


def slow_ticket_requests(logs: DataFrame, threshold: int = 1500) -> DataFrame:
    """Tickets whose 95th percentile response time exceeds ``threshold`` milliseconds.

    The percentile is exact: the smallest response time that at least 95 % of the
    ticket's response times do not exceed. Rows are first counted per ticket and
    response time, so a ticket with very many rows is a window over its distinct
    times only. ``log_rows`` counts rows without a response time too.
    """
    counts = (logs.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id", "response_time")
              .agg(F.count("*").alias("rows"), F.count("response_time").alias("timed")))
    ticket = Window.partitionBy("ticket_id")
    up_to = ticket.orderBy(F.col("response_time").asc_nulls_first())
    reached = F.sum("timed").over(up_to) * 100 >= F.sum("timed").over(ticket) * 95
    return (counts.withColumn("reached", reached)
            .groupBy("ticket_id")
            .agg(F.sum("rows").alias("log_rows"),
                 F.min(F.when(F.col("reached"), F.col("response_time"))).alias("p95_response_time"))
            .where(F.col("p95_response_time") > threshold))


def ticket_log_latency(tickets: DataFrame, logs: DataFrame) -> DataFrame:
    """Per resolved ticket version: its log rows before resolution and their mean response time.

    A version is a distinct (ticket_id, resolved_at) among rows with status
    'Resolved'. Log rows count when they carry that ticket id and a time
    strictly before resolved_at.

    No log row meets a version one by one. Logs are summed per (ticket,
    second) and per (ticket, day), partial aggregates that absorb a ticket
    holding a large share of the rows. Whole days before the resolution day
    come from a running sum over each ticket's days, with the versions placed
    before that day's logs (a ticket has at most one row per calendar day
    there); only the resolution day itself is joined at second level.
    """
    versions = (tickets.where((F.col("status") == "Resolved") & F.col("ticket_id").isNotNull()
                              & F.col("resolved_at").isNotNull())
                .select("ticket_id", "resolved_at").distinct())
    per_second = (logs.where(F.col("ticket_id").isNotNull() & F.col("timestamp").isNotNull())
                  .groupBy("ticket_id", "timestamp")
                  .agg(F.count("*").alias("rows"), F.sum("response_time").alias("rt_sum"),
                       F.count("response_time").alias("rt_n")))
    per_day = (per_second.groupBy("ticket_id", F.to_date("timestamp").alias("day"))
               .agg(F.sum("rows").alias("rows"), F.sum("rt_sum").alias("rt_sum"), F.sum("rt_n").alias("rt_n")))
    marks = versions.select("ticket_id", F.to_date("resolved_at").alias("day"), "resolved_at",
                            *[F.lit(0).cast("long").alias(c) for c in ("rows", "rt_sum", "rt_n")])
    days = per_day.select("ticket_id", "day", F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
                          "rows", "rt_sum", "rt_n")
    running = Window.partitionBy("ticket_id").orderBy("day", F.col("resolved_at").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_day = (marks.unionByName(days)
                  .select("ticket_id", "resolved_at",
                          *[F.sum(c).over(running).alias(f"prior_{c}") for c in ("rows", "rt_sum", "rt_n")])
                  .where(F.col("resolved_at").isNotNull()))
    same_day = (versions.withColumn("day", F.to_date("resolved_at"))
                .join(per_second.withColumn("day", F.to_date("timestamp")), ["ticket_id", "day"])
                .where(F.col("timestamp") < F.col("resolved_at"))
                .groupBy("ticket_id", "resolved_at")
                .agg(F.sum("rows").alias("day_rows"), F.sum("rt_sum").alias("day_rt_sum"),
                     F.sum("rt_n").alias("day_rt_n")))
    total = before_day.join(same_day, ["ticket_id", "resolved_at"], "left")
    rows = F.col("prior_rows") + F.coalesce("day_rows", F.lit(0))
    rt_sum = F.col("prior_rt_sum") + F.coalesce("day_rt_sum", F.lit(0))
    rt_n = F.col("prior_rt_n") + F.coalesce("day_rt_n", F.lit(0))
    return total.select("ticket_id", "resolved_at", rows.cast("long").alias("log_rows_before"),
                        F.try_divide(rt_sum.cast("double"), rt_n).alias("avg_response_before"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULLs equal)."""
    return df.distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_TICKET_VOLUME_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS created,
       CAST(count(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_count,
       CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_count,
       CAST(count(*) FILTER (WHERE status = 'Escalated') AS BIGINT) AS escalated_count
FROM support_tickets WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TICKET_BACKLOG_BY_DAY_SQL = """
SELECT d.day, CAST(count(DISTINCT t.ticket_id) AS BIGINT) AS backlog
FROM (SELECT CAST(x AS DATE) AS day
      FROM generate_series(TIMESTAMP '2025-04-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) AS g(x)) AS d
LEFT JOIN support_tickets AS t
  ON t.ticket_id IS NOT NULL AND t.created_at IS NOT NULL
 AND t.created_at < d.day + INTERVAL 1 DAY
 AND (t.resolved_at IS NULL OR t.resolved_at >= d.day + INTERVAL 1 DAY)
GROUP BY d.day
"""

DUPLICATE_ROWS_BY_DAY_SQL = """
SELECT 'support_logs' AS table_name, CAST("timestamp" AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT l) AS BIGINT) AS distinct_rows,
       CAST(count(*) - count(DISTINCT l) AS BIGINT) AS extra_copies
FROM support_logs AS l GROUP BY 2
UNION ALL
SELECT 'support_tickets', CAST(created_at AS DATE), CAST(count(*) AS BIGINT), CAST(count(DISTINCT t) AS BIGINT),
       CAST(count(*) - count(DISTINCT t) AS BIGINT)
FROM support_tickets AS t GROUP BY 2
"""

LATE_LOG_UPLOADS_SQL = """
SELECT file_id, object_key, file_day, uploaded_at, days_late FROM (
  SELECT file_id, object_key,
         TRY_CAST(nullif(regexp_extract(regexp_extract(object_key, '[^/]*$'), '\\d{4}-\\d{2}-\\d{2}'), '') AS DATE)
           AS file_day,
         uploaded_at FROM log_files)
CROSS JOIN LATERAL (SELECT CAST(date_diff('day', file_day, CAST(uploaded_at AS DATE)) - 1 AS INTEGER) AS days_late)
WHERE days_late >= 1
"""

MISSING_LOG_DAYS_SQL = """
WITH k AS (
  SELECT regexp_extract(object_key, '^support-logs/raw/(.*)/[^/]*$', 1) AS host,
         TRY_CAST(nullif(regexp_extract(regexp_extract(object_key, '[^/]*$'), '\\d{4}-\\d{2}-\\d{2}'), '') AS DATE)
           AS day
  FROM log_files WHERE regexp_matches(object_key, '^support-logs/raw/(.*)/[^/]*$'))
SELECT h.host, CAST(g.x AS DATE) AS day
FROM (SELECT DISTINCT host FROM k) AS h,
     generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) AS g(x)
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.host = h.host AND k.day = CAST(g.x AS DATE))
ORDER BY 1, 2
"""

REPEATED_TICKET_IDS_SQL = """
SELECT ticket_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT t) AS BIGINT) AS versions
FROM support_tickets AS t WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) >= 2
"""

TICKETS_WITH_LOG_ACTIVITY_SQL = """
SELECT i.ticket_id, CAST(coalesce(a.log_rows, 0) AS BIGINT) AS log_rows,
       CAST(coalesce(a.error_rows, 0) AS BIGINT) AS error_rows, a.avg_response_time
FROM (SELECT DISTINCT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL) AS i
LEFT JOIN (SELECT ticket_id, count(*) AS log_rows, count(*) FILTER (WHERE log_level = 'ERROR') AS error_rows,
                  avg(response_time) AS avg_response_time
           FROM support_logs GROUP BY ticket_id) AS a ON a.ticket_id = i.ticket_id
"""

DEDUP_SUPPORT_LOGS_SQL = "SELECT DISTINCT * FROM support_logs"

ERROR_RATE_BY_COMPONENT_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, component, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE error) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE log_level = 'ERROR') AS BIGINT) AS error_level,
       count(*) FILTER (WHERE error) / count(*) AS flagged_share
FROM support_logs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

SESSION_ACTIVITY_SQL = """
SELECT session_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(date_diff('day', CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE)) + 1 AS INTEGER)
         AS days_spanned
FROM support_logs WHERE session_id IS NOT NULL GROUP BY session_id
"""

TICKET_LOG_LATENCY_SQL = """
SELECT v.ticket_id, v.resolved_at, CAST(count(l.ticket_id) AS BIGINT) AS log_rows_before,
       avg(l.response_time) AS avg_response_before
FROM (SELECT DISTINCT ticket_id, resolved_at FROM support_tickets
      WHERE status = 'Resolved' AND ticket_id IS NOT NULL AND resolved_at IS NOT NULL) AS v
LEFT JOIN support_logs AS l ON l.ticket_id = v.ticket_id AND l."timestamp" < v.resolved_at
GROUP BY v.ticket_id, v.resolved_at
"""

AGENT_BACKLOG_BY_DAY_SQL = """
SELECT a.agent, d.day, CAST(count(DISTINCT t.ticket_id) AS BIGINT) AS backlog
FROM (SELECT DISTINCT agent FROM support_tickets WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL) AS a
CROSS JOIN (SELECT CAST(x AS DATE) AS day
            FROM generate_series(TIMESTAMP '2025-04-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) AS g(x)) AS d
LEFT JOIN support_tickets AS t
  ON t.agent IS NOT DISTINCT FROM a.agent AND t.ticket_id IS NOT NULL AND t.created_at IS NOT NULL
 AND t.created_at < d.day + INTERVAL 1 DAY
 AND (t.resolved_at IS NULL OR t.resolved_at >= d.day + INTERVAL 1 DAY)
GROUP BY a.agent, d.day
"""

SLOW_TICKET_REQUESTS_SQL = """
SELECT ticket_id, count(*) AS log_rows, quantile_disc(response_time, 0.95) AS p95_response_time
FROM support_logs WHERE ticket_id IS NOT NULL
GROUP BY ticket_id HAVING quantile_disc(response_time, 0.95) > 1500
"""
