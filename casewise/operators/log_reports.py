"""Reports over the warehouse log table.

The lookback reports all start from :func:`lookback_filter`, whose cutoff is a
constant that Spark pushes into the Parquet scan. Counts by level use the
stored text exactly; the error flag is a separate column and is not consulted.

:func:`log_report` computes every section from one scan: a single
grouping-sets aggregate (partial aggregation before the shuffle, so a ticket
holding a large share of the rows costs one map-side hash entry) whose small
result is stored once and shaped into the sections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions import lookback_cutoff, round_half_away
from casewise.session import materialize

DEFAULT_AS_OF = dt.date(2025, 7, 1)
DEFAULT_DAYS = 30

# Response-time buckets: upper bounds (exclusive) and labels; the last label
# takes everything else, exactly 1500 and NULL included.
RESPONSE_BUCKETS = [(500, "0-500ms"), (1000, "500-1000ms"), (1500, "1000-1500ms")]
RESPONSE_BUCKET_REST = ">1500ms"


def lookback_filter(logs: DataFrame, days: int = DEFAULT_DAYS, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows with timestamp >= 00:00 of (as_of - days); no upper bound, NULL times drop.

    ``as_of`` defaults to today's UTC date; ``days`` must lie in 1..90.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    cutoff = lookback_cutoff(as_of, days)
    # Built from text so that neither the Python nor the session time zone shifts it.
    return logs.where(F.col("timestamp") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))


def response_bucket(c: Column) -> Column:
    out = None
    for bound, label in RESPONSE_BUCKETS:
        out = F.when(c < bound, label) if out is None else out.when(c < bound, label)
    return out.otherwise(RESPONSE_BUCKET_REST)


def _sum_of(c: str) -> Column:
    """Sum as a double: no single value, however large, can overflow it."""
    return F.sum(F.col(c).cast("double"))


def _mean_or_zero(c: str) -> Column:
    """Sum over count; 0 when there is no value. The report uses the same formula."""
    return F.coalesce(F.try_divide(_sum_of(c), F.count(c)), F.lit(0.0))


def log_kpis(recent: DataFrame) -> DataFrame:
    """One row: total_logs, error_logs, warning_logs (by level text), avg_cpu, avg_response_time."""
    return recent.agg(
        F.count("*").alias("total_logs"),
        F.count_if(F.col("log_level") == "ERROR").alias("error_logs"),
        F.count_if(F.col("log_level") == "WARNING").alias("warning_logs"),
        round_half_away(_mean_or_zero("cpu"), 2).alias("avg_cpu"),
        round_half_away(_mean_or_zero("response_time"), 2).alias("avg_response_time"),
    )


def cpu_trend(recent: DataFrame) -> DataFrame:
    """Per calendar date: mean CPU (0 if none), date ascending."""
    return (recent.groupBy(F.to_date("timestamp").alias("date"))
            .agg(_mean_or_zero("cpu").alias("avg_cpu"))
            .orderBy("date"))


def response_trend(recent: DataFrame) -> DataFrame:
    """Per calendar date: mean response time (0 if none), date ascending."""
    return (recent.groupBy(F.to_date("timestamp").alias("date"))
            .agg(_mean_or_zero("response_time").alias("avg_response"))
            .orderBy("date"))


def log_levels(recent: DataFrame) -> DataFrame:
    """Rows per level text (NULL included), most frequent first."""
    return (recent.groupBy(F.col("log_level").alias("level")).count()
            .orderBy(F.desc("count"), F.asc_nulls_last("level")))


def response_distribution(recent: DataFrame) -> DataFrame:
    """Rows per response-time bucket; empty buckets are absent; largest first."""
    return (recent.groupBy(response_bucket(F.col("response_time")).alias("response_time_range")).count()
            .orderBy(F.desc("count"), F.asc("response_time_range")))


def top_user_agents(recent: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent user-agent strings (not parsed; NULL is a group)."""
    return (recent.groupBy("user_agent").count()
            .orderBy(F.desc("count"), F.asc_nulls_last("user_agent"))
            .limit(n))


def logs_by_ticket(recent: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tickets with most rows, with their ERROR and WARNING row counts."""
    return (recent.groupBy("ticket_id").agg(
                F.count("*").alias("log_count"),
                F.count_if(F.col("log_level") == "ERROR").alias("error_count"),
                F.count_if(F.col("log_level") == "WARNING").alias("warning_count"))
            .orderBy(F.desc("log_count"), F.asc_nulls_last("ticket_id"))
            .limit(n))


def hourly_log_volume(recent: DataFrame) -> DataFrame:
    """Rows per clock hour and level text among recent rows, hour ascending.

    The hour is built from the zone-less time's own fields, so no time zone
    can move it.
    """
    t = F.col("timestamp")
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return (recent.groupBy(hour.alias("hour"), F.col("log_level").alias("level"))
            .count()
            .orderBy("hour", F.asc_nulls_last("level")))


def ip_error_hotspots(recent: DataFrame) -> DataFrame:
    """Per client IP text among recent rows (NULL and '' are groups): rows and error-flagged rows."""
    return (recent.groupBy("ip")
            .agg(F.count("*").alias("rows"), F.count_if(F.col("error")).alias("flagged"))
            .orderBy(F.desc("flagged"), F.desc("rows"), F.asc_nulls_last("ip")))


# ---------------------------------------------------------------- all-time queries

def total_records(**tables: DataFrame) -> DataFrame:
    """One row per named table: table_name, total_records (0 for an empty table)."""
    parts = [df.agg(F.count("*").alias("total_records"))
               .select(F.lit(name).alias("table_name"), "total_records")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def avg_response_time(logs: DataFrame) -> DataFrame:
    """All-time mean response time, not rounded; NULL when there is none."""
    return logs.agg(F.avg("response_time").alias("avg_response_time"))


def records_by_level(logs: DataFrame) -> DataFrame:
    """All-time rows per level text, most frequent first."""
    return (logs.groupBy("log_level").agg(F.count("*").alias("total_records"))
            .orderBy(F.desc("total_records"), F.asc_nulls_last("log_level")))


def slowest_requests(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` slowest requests of all time (a distributed top-k, no full sort)."""
    return (logs.select("ticket_id", "response_time")
            .orderBy(F.desc_nulls_last("response_time"), F.asc_nulls_last("ticket_id"))
            .limit(n))


def error_records(logs: DataFrame) -> DataFrame:
    """Every row whose error flag is true; the level is not consulted."""
    return logs.where(F.col("error"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, values unchanged."""
    return df.limit(n)


# ---------------------------------------------------------------- one-scan report

LOG_GROUP_KEYS = ["date", "log_level", "bucket", "user_agent", "ticket_id"]


def log_report_partials(recent: DataFrame) -> DataFrame:
    """Mergeable per-group sums and counts for every report section, in one scan.

    Output: ``grouping`` (which key is grouped; 'all' for the whole input), the
    five key columns, and n, n_error, n_warning, cpu_sum, cpu_n, rt_sum, rt_n.
    Sums and counts merge by addition, so partials of separate inputs (stream
    micro-batches, say) combine.
    """
    keyed = recent.select(
        F.to_date("timestamp").alias("date"),
        "log_level",
        response_bucket(F.col("response_time")).alias("bucket"),
        "user_agent", "ticket_id", "cpu", "response_time",
    )
    grouped = keyed.groupingSets(
        [[], ["date"], ["log_level"], ["bucket"], ["user_agent"], ["ticket_id"]],
        *LOG_GROUP_KEYS,
    ).agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("n"),
        F.count_if(F.col("log_level") == "ERROR").alias("n_error"),
        F.count_if(F.col("log_level") == "WARNING").alias("n_warning"),
        _sum_of("cpu").alias("cpu_sum"),
        F.count("cpu").alias("cpu_n"),
        _sum_of("response_time").alias("rt_sum"),
        F.count("response_time").alias("rt_n"),
    )
    width = len(LOG_GROUP_KEYS)
    label = F.when(F.col("gid") == (1 << width) - 1, F.lit("all"))
    for i, key in enumerate(LOG_GROUP_KEYS):
        label = label.when(F.col("gid") == ((1 << width) - 1) ^ (1 << (width - 1 - i)), F.lit(key))
    return grouped.select(label.alias("grouping"), *LOG_GROUP_KEYS,
                          "n", "n_error", "n_warning", "cpu_sum", "cpu_n", "rt_sum", "rt_n")


def merge_log_partials(partials: DataFrame) -> DataFrame:
    """Add up partials of the same group."""
    return partials.groupBy("grouping", *LOG_GROUP_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("n", "n_error", "n_warning")],
        *[F.sum(c).alias(c) for c in ("cpu_sum", "cpu_n", "rt_sum", "rt_n")])


def _ratio_or_zero(num: str, den: str) -> Column:
    return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den)), F.lit(0.0))


def _flat(section: str, item: Column, metrics: dict[str, Column]) -> list[Column]:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"))
                      for m, v in metrics.items()])
    return [F.lit(section).alias("section"), item.cast("string").alias("item"),
            F.inline(pairs)]


def shape_log_report(groups: DataFrame, top_agents: int = 10, top_tickets: int = 20) -> DataFrame:
    """Flatten merged partials into (section, item, metric, value) rows."""
    def g(name: str) -> DataFrame:
        return groups.where(F.col("grouping") == name)

    whole = g("all").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                           for c in ("n", "n_error", "n_warning", "cpu_sum", "cpu_n", "rt_sum", "rt_n")])
    kpis = whole.select(*_flat("log_kpis", F.lit(None), {
        "total_logs": F.col("n"),
        "error_logs": F.col("n_error"),
        "warning_logs": F.col("n_warning"),
        "avg_cpu": round_half_away(_ratio_or_zero("cpu_sum", "cpu_n"), 2),
        "avg_response_time": round_half_away(_ratio_or_zero("rt_sum", "rt_n"), 2),
    }))
    day_text = F.date_format("date", "yyyy-MM-dd")
    cpu = g("date").select(*_flat("cpu_trend", day_text, {"avg_cpu": _ratio_or_zero("cpu_sum", "cpu_n")}))
    rt = g("date").select(*_flat("response_trend", day_text,
                                 {"avg_response": _ratio_or_zero("rt_sum", "rt_n")}))
    levels = g("log_level").select(*_flat("log_levels", F.col("log_level"), {"count": F.col("n")}))
    buckets = g("bucket").select(*_flat("response_distribution", F.col("bucket"), {"count": F.col("n")}))
    agents = (g("user_agent").orderBy(F.desc("n"), F.asc_nulls_last("user_agent")).limit(top_agents)
              .select(*_flat("top_user_agents", F.col("user_agent"), {"count": F.col("n")})))
    tickets = (g("ticket_id").orderBy(F.desc("n"), F.asc_nulls_last("ticket_id")).limit(top_tickets)
               .select(*_flat("logs_by_ticket", F.col("ticket_id"), {
                   "log_count": F.col("n"), "error_count": F.col("n_error"),
                   "warning_count": F.col("n_warning")})))
    out = kpis
    for part in (cpu, rt, levels, buckets, agents, tickets):
        out = out.unionByName(part)
    return out


def log_report(logs: DataFrame, days: int = DEFAULT_DAYS, as_of: dt.date | str | None = None) -> DataFrame:
    """The whole log report for one cutoff, flattened to (section, item, metric, value).

    One scan and one aggregation produce every section's figures; they are
    stored once (one row per group) and each section is shaped from them.
    """
    return shape_log_report(materialize(log_report_partials(lookback_filter(logs, days, as_of))))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECENT = "(SELECT * FROM support_logs WHERE \"timestamp\" >= TIMESTAMP '2025-06-01 00:00:00')"

LOOKBACK_LOGS_SQL = f"SELECT * FROM {_RECENT}"

LOG_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_logs,
       CAST(count(*) FILTER (WHERE log_level = 'ERROR') AS BIGINT) AS error_logs,
       CAST(count(*) FILTER (WHERE log_level = 'WARNING') AS BIGINT) AS warning_logs,
       round(coalesce(avg(cpu), 0), 2) AS avg_cpu,
       round(coalesce(avg(response_time), 0), 2) AS avg_response_time
FROM {_RECENT}
"""

CPU_TREND_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS date, coalesce(avg(cpu), 0) AS avg_cpu
FROM {_RECENT} GROUP BY 1 ORDER BY 1
"""

RESPONSE_TREND_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS date, coalesce(avg(response_time), 0) AS avg_response
FROM {_RECENT} GROUP BY 1 ORDER BY 1
"""

LOG_LEVELS_SQL = f"""
SELECT log_level AS level, CAST(count(*) AS BIGINT) AS count
FROM {_RECENT} GROUP BY 1 ORDER BY count DESC, level ASC NULLS LAST
"""

RESPONSE_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN response_time < 500 THEN '0-500ms'
            WHEN response_time < 1000 THEN '500-1000ms'
            WHEN response_time < 1500 THEN '1000-1500ms'
            ELSE '>1500ms' END AS response_time_range,
       CAST(count(*) AS BIGINT) AS count
FROM {_RECENT} GROUP BY 1 ORDER BY count DESC, response_time_range
"""

TOP_USER_AGENTS_SQL = f"""
SELECT user_agent, CAST(count(*) AS BIGINT) AS count
FROM {_RECENT} GROUP BY 1 ORDER BY count DESC, user_agent ASC NULLS LAST LIMIT 10
"""

LOGS_BY_TICKET_SQL = f"""
SELECT ticket_id, CAST(count(*) AS BIGINT) AS log_count,
       CAST(count(*) FILTER (WHERE log_level = 'ERROR') AS BIGINT) AS error_count,
       CAST(count(*) FILTER (WHERE log_level = 'WARNING') AS BIGINT) AS warning_count
FROM {_RECENT} GROUP BY 1 ORDER BY log_count DESC, ticket_id ASC NULLS LAST LIMIT 20
"""

HOURLY_LOG_VOLUME_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour, log_level AS level, CAST(count(*) AS BIGINT) AS count
FROM {_RECENT} GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""

IP_ERROR_HOTSPOTS_SQL = f"""
SELECT ip, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE error) AS BIGINT) AS flagged
FROM {_RECENT} GROUP BY ip ORDER BY flagged DESC, rows DESC, ip ASC NULLS LAST
"""

TOTAL_RECORDS_SQL = """
SELECT 'support_logs' AS table_name, CAST(count(*) AS BIGINT) AS total_records FROM support_logs
UNION ALL
SELECT 'support_tickets', CAST(count(*) AS BIGINT) FROM support_tickets
"""

AVG_RESPONSE_TIME_SQL = "SELECT avg(response_time) AS avg_response_time FROM support_logs"

RECORDS_BY_LEVEL_SQL = """
SELECT log_level, CAST(count(*) AS BIGINT) AS total_records
FROM support_logs GROUP BY 1 ORDER BY total_records DESC, log_level ASC NULLS LAST
"""

SLOWEST_REQUESTS_SQL = """
SELECT ticket_id, response_time FROM support_logs
ORDER BY response_time DESC NULLS LAST, ticket_id ASC NULLS LAST LIMIT 10
"""

ERROR_RECORDS_SQL = "SELECT * FROM support_logs WHERE error"

LOG_REPORT_SQL = f"""
WITH r AS {_RECENT}
SELECT 'log_kpis' AS section, CAST(NULL AS VARCHAR) AS item, metric, value FROM (
  SELECT CAST(count(*) AS DOUBLE) AS total_logs,
         CAST(count(*) FILTER (WHERE log_level = 'ERROR') AS DOUBLE) AS error_logs,
         CAST(count(*) FILTER (WHERE log_level = 'WARNING') AS DOUBLE) AS warning_logs,
         round(coalesce(avg(cpu), 0), 2) AS avg_cpu,
         round(coalesce(avg(response_time), 0), 2) AS avg_response_time
  FROM r) UNPIVOT (value FOR metric IN (total_logs, error_logs, warning_logs, avg_cpu, avg_response_time))
UNION ALL
SELECT 'cpu_trend', strftime(CAST("timestamp" AS DATE), '%Y-%m-%d'), 'avg_cpu', coalesce(avg(cpu), 0)
FROM r GROUP BY CAST("timestamp" AS DATE)
UNION ALL
SELECT 'response_trend', strftime(CAST("timestamp" AS DATE), '%Y-%m-%d'), 'avg_response',
       coalesce(avg(response_time), 0)
FROM r GROUP BY CAST("timestamp" AS DATE)
UNION ALL
SELECT 'log_levels', log_level, 'count', CAST(count(*) AS DOUBLE) FROM r GROUP BY log_level
UNION ALL
SELECT 'response_distribution', b, 'count', CAST(count(*) AS DOUBLE) FROM (
  SELECT CASE WHEN response_time < 500 THEN '0-500ms' WHEN response_time < 1000 THEN '500-1000ms'
              WHEN response_time < 1500 THEN '1000-1500ms' ELSE '>1500ms' END AS b FROM r) GROUP BY b
UNION ALL
SELECT 'top_user_agents', user_agent, 'count', CAST(c AS DOUBLE) FROM (
  SELECT user_agent, count(*) AS c FROM r GROUP BY user_agent
  ORDER BY c DESC, user_agent ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'logs_by_ticket', ticket_id, metric, value FROM (
  SELECT ticket_id, CAST(count(*) AS DOUBLE) AS log_count,
         CAST(count(*) FILTER (WHERE log_level = 'ERROR') AS DOUBLE) AS error_count,
         CAST(count(*) FILTER (WHERE log_level = 'WARNING') AS DOUBLE) AS warning_count
  FROM r GROUP BY ticket_id ORDER BY log_count DESC, ticket_id ASC NULLS LAST LIMIT 20
) UNPIVOT (value FOR metric IN (log_count, error_count, warning_count))
"""

__all__ = [
    "lookback_filter", "log_kpis", "cpu_trend", "response_trend", "log_levels",
    "response_distribution", "top_user_agents", "logs_by_ticket", "total_records",
    "avg_response_time", "records_by_level", "slowest_requests", "error_records", "preview",
    "log_report_partials", "merge_log_partials", "shape_log_report", "log_report",
]
