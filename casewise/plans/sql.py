"""Ad-hoc SQL over named frames or registered tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from casewise.sources.tables import read_table


def sql_transform(spark: SparkSession, query: str, args: dict[str, Any] | None = None,
                  **frames: DataFrame) -> DataFrame:
    """Run caller-supplied SQL; each keyword frame is visible to it under its name.

    Values go in as named parameters (``:name`` in the query), never pasted
    into the text.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


# An ad-hoc check after a load: rows and error rows per level among requests
# at or above a latency threshold, next to the ticket count.
ADHOC_EXAMPLE = """
SELECT l.log_level, COUNT(*) AS total_records, COUNT_IF(l.error) AS flagged_errors,
       (SELECT COUNT(*) FROM support_tickets) AS tickets
FROM support_logs AS l
WHERE l.response_time >= :min_ms
GROUP BY l.log_level
"""


def run_adhoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example ad-hoc query over the two warehouse tables."""
    return sql_transform(spark, ADHOC_EXAMPLE, {"min_ms": 1000},
                         support_logs=read_table(spark, tables_dir, "support_logs"),
                         support_tickets=read_table(spark, tables_dir, "support_tickets"))


ADHOC_EXAMPLE_SQL = """
SELECT l.log_level, CAST(COUNT(*) AS BIGINT) AS total_records,
       CAST(COUNT(*) FILTER (WHERE l.error) AS BIGINT) AS flagged_errors,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM support_tickets) AS tickets
FROM support_logs AS l WHERE l.response_time >= 1000 GROUP BY l.log_level
"""
