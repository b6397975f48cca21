"""Figures precomputed for every filter of a dashboard, and log messages reduced to patterns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.columns import WHITESPACE
from casewise.operators.ticket_reports import resolution_minutes

DIMENSIONS = ["month", "agent", "issue_category", "channel", "priority"]


def ticket_report_cube(tickets: DataFrame) -> DataFrame:
    """Ticket figures for every combination of values of every subset of :data:`DIMENSIONS`.

    ``grouped_by`` names the subset, as a NULL dimension may be a value or outside it. Rows are
    first summed for each full combination, and all subsets from those sums. Distinct tickets
    do not add up where a ticket has several rows: only the rows of such tickets are
    grouped by ticket and subset, to take off what was counted more than once. An
    empty table gives the grand total, all figures 0.
    """
    keyed = tickets.withColumn("month", F.trunc("created_at", "month"))
    minutes = resolution_minutes()
    fine = keyed.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("n"), F.count("ticket_id").alias("n_ticket"), F.count_if(F.col("status") == "Open").alias("n_open"),
        F.count_if(F.col("status") == "Resolved").alias("n_resolved"),
        F.sum(minutes).alias("min_sum"), F.count(minutes).alias("min_n"))
    sets = [list(s) for k in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, k)]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("grouped_by")
    sums = fine.groupingSets(sets, *DIMENSIONS).agg(
        grouped_by, *[F.sum(c).alias(c) for c in ("n", "n_ticket", "n_open", "n_resolved", "min_sum", "min_n")])
    several = (tickets.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(F.count("*").alias("n"))
               .where(F.col("n") > 1))
    repeats = (keyed.join(several, "ticket_id", "left_semi")
               .groupingSets([[*s, "ticket_id"] for s in sets], *DIMENSIONS, "ticket_id")
               .agg(grouped_by, (F.count("*") - 1).alias("n_repeat")).drop("ticket_id"))
    grouped = sums.unionByName(repeats, allowMissingColumns=True).groupBy("grouped_by", *DIMENSIONS).agg(
        total("n").alias("tickets"), (total("n_ticket") - total("n_repeat")).alias("distinct_tickets"),
        total("n_open").alias("open_tickets"), total("n_resolved").alias("resolved_tickets"),
        F.coalesce(F.try_divide(F.sum("min_sum").cast("double"), F.sum("min_n")), F.lit(0.0)).alias("avg_resolution_minutes"))
    none = tickets.sparkSession.range(1).select(
        F.lit("").alias("grouped_by"), *[F.lit(None).cast(grouped.schema[d].dataType).alias(d) for d in DIMENSIONS],
        *[F.lit(0).cast("long").alias(c) for c in ("tickets", "distinct_tickets", "open_tickets", "resolved_tickets")],
        F.lit(0.0).alias("avg_resolution_minutes"))
    return grouped.unionByName(none.join(tickets.select(F.lit(1).alias("any")).limit(1), how="left_anti", on=F.lit(True)))


def message_pattern(message: str = "message"):
    """The words of a message joined by single spaces, those with a digit replaced by '#'."""
    words = F.split(F.translate(F.col(message), WHITESPACE, " " * len(WHITESPACE)), " ", -1)
    return F.concat_ws(" ", F.transform(F.filter(words, lambda w: w != ""), lambda w: F.when(w.rlike("[0-9]"), "#").otherwise(w)))


def log_message_patterns(logs: DataFrame) -> DataFrame:
    """Per message pattern: rows, error-flagged rows, components, first and last time. Rows without a message are left out."""
    return (logs.where(F.col("message").isNotNull()).groupBy(message_pattern().alias("pattern")).agg(
        F.count("*").alias("messages"), F.count_if(F.col("error")).alias("error_messages"),
        F.count_distinct("component").alias("components"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TICKET_REPORT_CUBE_SQL = """
WITH t AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM support_tickets)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(agent) = 0 THEN 'agent' END,
         CASE WHEN grouping(issue_category) = 0 THEN 'issue_category' END,
         CASE WHEN grouping(channel) = 0 THEN 'channel' END, CASE WHEN grouping(priority) = 0 THEN 'priority' END) AS grouped_by,
       month, agent, issue_category, channel, priority, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(DISTINCT ticket_id) AS BIGINT) AS distinct_tickets,
       CAST(count(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_tickets,
       CAST(count(*) FILTER (WHERE status = 'Resolved') AS BIGINT) AS resolved_tickets,
       coalesce(avg(date_diff('minute', created_at, resolved_at)), 0) AS avg_resolution_minutes
FROM t GROUP BY CUBE (month, agent, issue_category, channel, priority)
"""

_SPACES = "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE)

LOG_MESSAGE_PATTERNS_SQL = f"""
SELECT array_to_string(list_transform(list_filter(string_split_regex(message, '[{_SPACES}]+'), lambda w: w <> ''),
                                      lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' ') AS pattern,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(*) FILTER (WHERE error) AS BIGINT) AS error_messages,
       CAST(count(DISTINCT component) AS BIGINT) AS components, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM support_logs WHERE message IS NOT NULL GROUP BY 1
"""
