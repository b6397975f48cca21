"""Reports over the warehouse ticket table.

Repeated rows each count (tickets are never deduplicated), text is compared
exactly, and NULL values form their own group. Resolution minutes count the
minute boundaries crossed between creation and resolution.

:func:`ticket_groups` computes every grouped figure of the report in one scan
(a grouping-sets aggregate) whose small result is stored once; the report
and the chart series are shaped from it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions import (
    format_timestamp,
    label_or,
    minutes_between,
    round_half_away,
    round_half_up_whole,
)
from casewise.session import materialize


def resolution_minutes() -> Column:
    return minutes_between(F.col("created_at"), F.col("resolved_at"))


def is_resolved_with_time() -> Column:
    return (F.col("status") == "Resolved") & F.col("resolved_at").isNotNull()


def ticket_kpis(tickets: DataFrame) -> DataFrame:
    """One row: total_tickets, open_tickets, resolved_tickets, active_agents, avg_interactions."""
    return tickets.agg(
        F.count("*").alias("total_tickets"),
        F.count_if(F.col("status") == "Open").alias("open_tickets"),
        F.count_if(F.col("status") == "Resolved").alias("resolved_tickets"),
        F.count_distinct("agent").alias("active_agents"),
        round_half_away(F.coalesce(F.avg("num_interactions"), F.lit(0.0)), 2).alias("avg_interactions"),
    )


def _count_by(tickets: DataFrame, col: str, name: str, ordered: bool = True) -> DataFrame:
    out = tickets.groupBy(F.col(col).alias(name)).count()
    return out.orderBy(F.desc("count"), F.asc_nulls_last(name)) if ordered else out


def tickets_by_agent(tickets: DataFrame) -> DataFrame:
    """name, count per agent value; busiest first."""
    return _count_by(tickets, "agent", "name")


def tickets_by_channel(tickets: DataFrame) -> DataFrame:
    """channel, count; most used first."""
    return _count_by(tickets, "channel", "channel")


def tickets_by_priority(tickets: DataFrame) -> DataFrame:
    """priority, count; most frequent first."""
    return _count_by(tickets, "priority", "priority")


def tickets_by_status(tickets: DataFrame) -> DataFrame:
    """status, count; unordered."""
    return _count_by(tickets, "status", "status", ordered=False)


def resolution_by_category(tickets: DataFrame) -> DataFrame:
    """Mean resolution minutes per category over 'Resolved' rows with a resolution time."""
    return (tickets.where(is_resolved_with_time())
            .groupBy(F.col("issue_category").alias("category"))
            .agg(F.coalesce(F.avg(resolution_minutes()), F.lit(0.0)).alias("avg_time"))
            .orderBy(F.desc("avg_time"), F.asc_nulls_last("category")))


def agent_performance(tickets: DataFrame) -> DataFrame:
    """Per agent: tickets_handled, resolved_count, avg_resolution_minutes over all statuses."""
    return (tickets.groupBy("agent").agg(
                F.count("*").alias("tickets_handled"),
                F.count_if(F.col("status") == "Resolved").alias("resolved_count"),
                F.coalesce(F.avg(resolution_minutes()), F.lit(0.0)).alias("avg_resolution_minutes"))
            .orderBy(F.desc("tickets_handled"), F.asc_nulls_last("agent")))


def recent_tickets(tickets: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest tickets, times as text; a distributed top-k, no full sort."""
    rest = ["agent", "channel", "issue_category", "priority", "status", "num_interactions", "resolved_at"]
    order = [F.desc_nulls_last("created_at"), F.asc_nulls_last("ticket_id")] + [F.asc_nulls_last(c) for c in rest]
    return (tickets.orderBy(*order).limit(n)
            .select("ticket_id", "agent", "channel", "issue_category", "priority", "status",
                    F.col("num_interactions").cast("long").alias("interactions"),
                    resolution_minutes().alias("resolution_minutes"),
                    format_timestamp("created_at").alias("created_at"),
                    format_timestamp("resolved_at").alias("resolved_at")))


def agent_workload_by_day(tickets: DataFrame) -> DataFrame:
    """Per agent and day: rows created that day and rows resolved that day (status 'Resolved').

    Both counts are partial aggregates keyed by (agent, day); the two small
    results are joined on that key.
    """
    created = (tickets.where(F.col("created_at").isNotNull())
               .groupBy("agent", F.to_date("created_at").alias("day")).agg(F.count("*").alias("created")))
    resolved = (tickets.where((F.col("status") == "Resolved") & F.col("resolved_at").isNotNull())
                .groupBy(F.col("agent").alias("r_agent"), F.to_date("resolved_at").alias("r_day"))
                .agg(F.count("*").alias("resolved")))
    joined = created.join(resolved, F.col("agent").eqNullSafe(F.col("r_agent"))
                          & (F.col("day") == F.col("r_day")), "full_outer")
    return joined.select(F.coalesce("agent", "r_agent").alias("agent"),
                         F.coalesce("day", "r_day").alias("day"),
                         F.coalesce("created", F.lit(0)).cast("long").alias("created"),
                         F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved"))


def agent_performance_display(tickets: DataFrame) -> DataFrame:
    """Agent table as displayed: 'N/A' for a missing name, whole-minute mean."""
    return agent_performance(tickets).select(
        label_or("agent", "N/A").alias("agent"),
        F.coalesce("tickets_handled", F.lit(0)).cast("long").alias("tickets_handled"),
        F.coalesce("resolved_count", F.lit(0)).cast("long").alias("resolved_count"),
        round_half_up_whole("avg_resolution_minutes").alias("avg_resolution_minutes"))


# ---------------------------------------------------------------- one-scan report

TICKET_GROUP_KEYS = ["agent", "channel", "priority", "status", "issue_category"]
_SUMS = ("n", "n_open", "n_resolved", "inter_sum", "inter_n", "min_sum", "min_n",
         "res_rows", "res_min_sum", "res_min_n")


def ticket_groups(tickets: DataFrame) -> DataFrame:
    """Mergeable sums and counts for the whole table and per key, in one scan.

    Output: ``grouping`` ('all' or the grouped key), the five key columns and
    n, n_open, n_resolved, inter_sum, inter_n, min_sum, min_n, res_rows,
    res_min_sum, res_min_n (the last three over 'Resolved' rows with a time).
    """
    minutes = resolution_minutes()
    res = is_resolved_with_time()
    grouped = tickets.groupingSets(
        [[]] + [[k] for k in TICKET_GROUP_KEYS], *TICKET_GROUP_KEYS,
    ).agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("n"),
        F.count_if(F.col("status") == "Open").alias("n_open"),
        F.count_if(F.col("status") == "Resolved").alias("n_resolved"),
        F.sum(F.col("num_interactions").cast("double")).alias("inter_sum"),
        F.count("num_interactions").alias("inter_n"),
        F.sum(minutes).alias("min_sum"),
        F.count(minutes).alias("min_n"),
        F.count_if(res).alias("res_rows"),
        F.sum(F.when(res, minutes)).alias("res_min_sum"),
        F.count(F.when(res, minutes)).alias("res_min_n"),
    )
    width = len(TICKET_GROUP_KEYS)
    label = F.when(F.col("gid") == (1 << width) - 1, F.lit("all"))
    for i, key in enumerate(TICKET_GROUP_KEYS):
        label = label.when(F.col("gid") == ((1 << width) - 1) ^ (1 << (width - 1 - i)), F.lit(key))
    return grouped.select(label.alias("grouping"), *TICKET_GROUP_KEYS, *_SUMS)


def merge_ticket_groups(partials: DataFrame) -> DataFrame:
    """Add up partials of the same group."""
    return partials.groupBy("grouping", *TICKET_GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])


def _ratio_or_zero(num: str, den: str) -> Column:
    return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den)), F.lit(0.0))


def _flat(section: str, item: Column, metrics: dict[str, Column]) -> list[Column]:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"))
                      for m, v in metrics.items()])
    return [F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(pairs)]


def _by(groups: DataFrame, name: str) -> DataFrame:
    return groups.where(F.col("grouping") == name)


def shape_ticket_report(groups: DataFrame) -> DataFrame:
    """Flatten merged ticket groups into (section, item, metric, value) rows."""
    head = groups.where(F.col("grouping").isin("all", "agent"))
    in_all = F.col("grouping") == "all"
    whole = head.agg(
        *[F.coalesce(F.sum(F.when(in_all, F.col(c))), F.lit(0)).alias(c) for c in _SUMS],
        F.count_if((F.col("grouping") == "agent") & F.col("agent").isNotNull()).alias("active_agents"))
    kpis = whole.select(*_flat("ticket_kpis", F.lit(None), {
        "total_tickets": F.col("n"),
        "open_tickets": F.col("n_open"),
        "resolved_tickets": F.col("n_resolved"),
        "active_agents": F.col("active_agents"),
        "avg_interactions": round_half_away(_ratio_or_zero("inter_sum", "inter_n"), 2),
    }))
    parts = [kpis]
    for section, key in (("tickets_by_agent", "agent"), ("tickets_by_channel", "channel"),
                         ("tickets_by_priority", "priority"), ("tickets_by_status", "status")):
        parts.append(_by(groups, key).select(*_flat(section, F.col(key), {"count": F.col("n")})))
    parts.append(_by(groups, "issue_category").where(F.col("res_rows") > 0).select(
        *_flat("resolution_by_category", F.col("issue_category"),
               {"avg_time": _ratio_or_zero("res_min_sum", "res_min_n")})))
    parts.append(_by(groups, "agent").select(*_flat("agent_performance", F.col("agent"), {
        "tickets_handled": F.col("n"),
        "resolved_count": F.col("n_resolved"),
        "avg_resolution_minutes": _ratio_or_zero("min_sum", "min_n"),
    })))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class TicketReport(NamedTuple):
    """The flattened report sections and the list of newest tickets."""
    sections: DataFrame
    recent: DataFrame


def ticket_report(tickets: DataFrame, n_recent: int = 100) -> TicketReport:
    """The whole ticket report from one input."""
    return TicketReport(shape_ticket_report(materialize(ticket_groups(tickets))),
                        recent_tickets(tickets, n_recent))


def ticket_chart_series(tickets: DataFrame) -> DataFrame:
    """Chart-ready (chart, label, value): counts per key and whole-minute resolution by category."""
    groups = materialize(ticket_groups(tickets))
    parts = []
    for chart, key in (("tickets_by_agent", "agent"), ("tickets_by_channel", "channel"),
                       ("tickets_by_priority", "priority"), ("tickets_by_status", "status")):
        parts.append(_by(groups, key).select(
            F.lit(chart).alias("chart"), label_or(key, "Unknown").alias("label"),
            F.col("n").cast("long").alias("value")))
    parts.append(_by(groups, "issue_category").where(F.col("res_rows") > 0).select(
        F.lit("resolution_by_category").alias("chart"),
        label_or("issue_category", "Unknown").alias("label"),
        round_half_up_whole(_ratio_or_zero("res_min_sum", "res_min_n")).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MINUTES = "date_diff('minute', created_at, resolved_at)"

AGENT_WORKLOAD_BY_DAY_SQL = """
WITH c AS (SELECT agent, CAST(created_at AS DATE) AS day, count(*) AS created FROM support_tickets
           WHERE created_at IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT agent, CAST(resolved_at AS DATE) AS day, count(*) AS resolved FROM support_tickets
           WHERE status = 'Resolved' AND resolved_at IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(c.agent, r.agent) AS agent, coalesce(c.day, r.day) AS day,
       CAST(coalesce(c.created, 0) AS BIGINT) AS created, CAST(coalesce(r.resolved, 0) AS BIGINT) AS resolved
FROM c FULL OUTER JOIN r ON c.agent IS NOT DISTINCT FROM r.agent AND c.day = r.day
"""

TICKET_KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_tickets,
       CAST(count(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_tickets,
       CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_tickets,
       CAST(count(DISTINCT agent) AS BIGINT) AS active_agents,
       round(coalesce(avg(num_interactions), 0), 2) AS avg_interactions
FROM support_tickets
"""

TICKETS_BY_AGENT_SQL = """
SELECT agent AS name, CAST(count(*) AS BIGINT) AS count FROM support_tickets
GROUP BY 1 ORDER BY count DESC, name ASC NULLS LAST
"""

TICKETS_BY_CHANNEL_SQL = """
SELECT channel, CAST(count(*) AS BIGINT) AS count FROM support_tickets
GROUP BY 1 ORDER BY count DESC, channel ASC NULLS LAST
"""

TICKETS_BY_PRIORITY_SQL = """
SELECT priority, CAST(count(*) AS BIGINT) AS count FROM support_tickets
GROUP BY 1 ORDER BY count DESC, priority ASC NULLS LAST
"""

TICKETS_BY_STATUS_SQL = "SELECT status, CAST(count(*) AS BIGINT) AS count FROM support_tickets GROUP BY 1"

RESOLUTION_BY_CATEGORY_SQL = f"""
SELECT issue_category AS category, coalesce(avg({_MINUTES}), 0) AS avg_time
FROM support_tickets WHERE status = 'Resolved' AND resolved_at IS NOT NULL
GROUP BY 1 ORDER BY avg_time DESC, category ASC NULLS LAST
"""

AGENT_PERFORMANCE_SQL = f"""
SELECT agent, CAST(count(*) AS BIGINT) AS tickets_handled,
       CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_count,
       coalesce(avg({_MINUTES}), 0) AS avg_resolution_minutes
FROM support_tickets GROUP BY 1 ORDER BY tickets_handled DESC, agent ASC NULLS LAST
"""

RECENT_TICKETS_SQL = f"""
SELECT ticket_id, agent, channel, issue_category, priority, status,
       CAST(num_interactions AS BIGINT) AS interactions, {_MINUTES} AS resolution_minutes,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(resolved_at, '%Y-%m-%d %H:%M:%S') AS resolved_at
FROM support_tickets
ORDER BY support_tickets.created_at DESC NULLS LAST, ticket_id ASC NULLS LAST, agent ASC NULLS LAST,
         channel ASC NULLS LAST, issue_category ASC NULLS LAST, priority ASC NULLS LAST,
         status ASC NULLS LAST, num_interactions ASC NULLS LAST, support_tickets.resolved_at ASC NULLS LAST
LIMIT 100
"""

AGENT_PERFORMANCE_DISPLAY_SQL = f"""
SELECT CASE WHEN agent IS NULL OR agent = '' THEN 'N/A' ELSE agent END AS agent,
       tickets_handled, resolved_count, CAST(floor(avg_resolution_minutes + 0.5) AS BIGINT) AS avg_resolution_minutes
FROM ({AGENT_PERFORMANCE_SQL})
"""

_LABEL = "CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"

TICKET_CHART_SERIES_SQL = f"""
SELECT 'tickets_by_agent' AS chart, {_LABEL.format(c='agent')} AS label, CAST(count(*) AS BIGINT) AS value
FROM support_tickets GROUP BY agent
UNION ALL
SELECT 'tickets_by_channel', {_LABEL.format(c='channel')}, CAST(count(*) AS BIGINT)
FROM support_tickets GROUP BY channel
UNION ALL
SELECT 'tickets_by_priority', {_LABEL.format(c='priority')}, CAST(count(*) AS BIGINT)
FROM support_tickets GROUP BY priority
UNION ALL
SELECT 'tickets_by_status', {_LABEL.format(c='status')}, CAST(count(*) AS BIGINT)
FROM support_tickets GROUP BY status
UNION ALL
SELECT 'resolution_by_category', {_LABEL.format(c='issue_category')},
       CAST(floor(coalesce(avg({_MINUTES}), 0) + 0.5) AS BIGINT)
FROM support_tickets WHERE status = 'Resolved' AND resolved_at IS NOT NULL GROUP BY issue_category
"""

TICKET_REPORT_SQL = f"""
SELECT 'ticket_kpis' AS section, CAST(NULL AS VARCHAR) AS item, metric, value FROM (
  SELECT CAST(count(*) AS DOUBLE) AS total_tickets,
         CAST(count(*) FILTER (WHERE status = 'Open') AS DOUBLE) AS open_tickets,
         CAST(count(*) FILTER (WHERE status = 'Resolved') AS DOUBLE) AS resolved_tickets,
         CAST(count(DISTINCT agent) AS DOUBLE) AS active_agents,
         round(coalesce(avg(num_interactions), 0), 2) AS avg_interactions
  FROM support_tickets
) UNPIVOT (value FOR metric IN (total_tickets, open_tickets, resolved_tickets, active_agents, avg_interactions))
UNION ALL SELECT 'tickets_by_agent', agent, 'count', CAST(count(*) AS DOUBLE) FROM support_tickets GROUP BY agent
UNION ALL SELECT 'tickets_by_channel', channel, 'count', CAST(count(*) AS DOUBLE) FROM support_tickets GROUP BY channel
UNION ALL SELECT 'tickets_by_priority', priority, 'count', CAST(count(*) AS DOUBLE) FROM support_tickets GROUP BY priority
UNION ALL SELECT 'tickets_by_status', status, 'count', CAST(count(*) AS DOUBLE) FROM support_tickets GROUP BY status
UNION ALL
SELECT 'resolution_by_category', issue_category, 'avg_time', coalesce(avg({_MINUTES}), 0)
FROM support_tickets WHERE status = 'Resolved' AND resolved_at IS NOT NULL GROUP BY issue_category
UNION ALL
SELECT 'agent_performance', agent, metric, value FROM (
  SELECT agent, CAST(count(*) AS DOUBLE) AS tickets_handled,
         CAST(count(*) FILTER (WHERE status = 'Resolved') AS DOUBLE) AS resolved_count,
         coalesce(avg({_MINUTES}), 0) AS avg_resolution_minutes
  FROM support_tickets GROUP BY agent
) UNPIVOT (value FOR metric IN (tickets_handled, resolved_count, avg_resolution_minutes))
"""
