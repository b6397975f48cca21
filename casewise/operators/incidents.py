"""Error rows joined into incidents.

A component may hold most of the rows, so none is ordered as a whole. Rows are first
counted by their exact time, and times are put in order hour by hour. That leaves a few
stretches for each hour; an incident still open at the end of an hour is handed on
to the next by ordering only those stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.session import stored


def _micros(c: str) -> Column:
    """Microseconds of a zone-less time, for exact differences."""
    return F.unix_micros(F.col(c).cast("timestamp"))


def _stretches(times: DataFrame, keys: list[str], gap_seconds: int, start: str, end: str, name: str) -> DataFrame:
    """Add ``name``: the start of the stretch that each row belongs to, stretches being parted by a longer pause."""
    order = Window.partitionBy(*keys).orderBy(start)
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = times.withColumn("before", before)
    fresh = F.col("before").isNull() | (_micros(start) - _micros("before") > gap_seconds * 1_000_000)
    return (marked.withColumn("first", F.when(fresh, F.col(start)))
            .withColumn(name, F.last("first", ignorenulls=True).over(order)).drop("before", "first"))


def error_incidents(logs: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """One row for each incident: component, started_at, ended_at, error_rows and tickets.

    Rows with the error flag and a time belong to one incident of their component (NULL is
    one of its own) while each follows at most ``gap_seconds`` after the one before.
    Repeated rows each count; ``tickets`` counts distinct ids.
    """
    errors = logs.where(F.col("error") & F.col("timestamp").isNotNull()).select("component", "timestamp", "ticket_id")
    counted = stored(errors.groupBy("component", "timestamp", "ticket_id").agg(F.count("*").alias("n")), "error-times")
    hour = F.date_trunc("hour", F.col("timestamp").cast("timestamp"))
    times = counted.groupBy("component", "timestamp").agg(F.sum("n").alias("n")).withColumn("hour", hour)
    in_hour = stored(_stretches(times, ["component", "hour"], gap_seconds, "timestamp", "timestamp", "stretch"), "error-hours")
    stretches = (in_hour.groupBy("component", "hour", "stretch")
                 .agg(F.max("timestamp").alias("until"), F.sum("n").alias("n")))
    joined = stored(_stretches(stretches, ["component"], gap_seconds, "stretch", "until", "started_at"), "error-stretches")
    totals = joined.groupBy("component", "started_at").agg(F.max("until").alias("ended_at"), F.sum("n").alias("error_rows"))

    def same(a: str, b: str, *columns: str) -> Column:
        both = F.col(f"{a}.component").eqNullSafe(F.col(f"{b}.component"))
        for c in columns:
            both &= F.col(f"{a}.{c}") == F.col(f"{b}.{c}")
        return both

    tickets = (counted.where(F.col("ticket_id").isNotNull()).alias("c")
               .join(in_hour.alias("h"), same("c", "h", "timestamp"))
               .select("c.component", "h.hour", "h.stretch", "c.ticket_id").distinct().alias("t")
               .join(joined.alias("j"), same("t", "j", "hour", "stretch"))
               .select("t.component", "j.started_at", "t.ticket_id").distinct()
               .groupBy("component", "started_at").agg(F.count("*").alias("tickets")))
    return (totals.alias("a").join(tickets.alias("b"), same("a", "b", "started_at"), "left")
            .select("a.component", "a.started_at", "a.ended_at", "a.error_rows",
                    F.coalesce("b.tickets", F.lit(0)).cast("long").alias("tickets")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ERROR_INCIDENTS_SQL = """
WITH e AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 5 MINUTE, true) AS fresh
  FROM support_logs WHERE error AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY component ORDER BY "timestamp")),
numbered AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY component ORDER BY "timestamp"
                                                         RANGE UNBOUNDED PRECEDING) AS incident FROM e)
SELECT component, min("timestamp") AS started_at, max("timestamp") AS ended_at, CAST(count(*) AS BIGINT) AS error_rows,
       CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets
FROM numbered GROUP BY component, incident
"""
