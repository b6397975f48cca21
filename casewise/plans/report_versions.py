"""Reports published in versions, so that readers always see a whole one.

A catalog table holds one partition for each version. A new version is written in
full before the table's ``current_version`` property names it: readers go by that
property, so a publication that stops midway changes nothing for them, and the next
one writes the same version number anew. Versions beyond those kept are dropped
from the table, with their files, once the new one is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.sources.warehouse import REPLACEABLE, replace_partitions

CURRENT = "current_version"


def create_report_table(spark: SparkSession, table: str, columns: str) -> None:
    """Create an empty table of report versions with the given columns (as in a CREATE TABLE statement)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, version INT) {REPLACEABLE} PARTITIONED BY (version)")


def current_version(spark: SparkSession, table: str) -> int:
    """Number of the version that readers see; 0 before the first."""
    found = [r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == CURRENT]
    return int(found[0]) if found else 0


def publish_report(spark: SparkSession, table: str, report: DataFrame, keep: int = 2) -> int:
    """Publish ``report`` as the next version and return its number; the newest ``keep`` versions stay."""
    if keep < 1:
        raise ValueError("at least the new version is kept")
    version = current_version(spark, table) + 1
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (version = {version})")  # of a run that stopped
    replace_partitions(report.repartition(1).withColumn("version", F.lit(version)), table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{CURRENT}' = '{version}')")
    for r in spark.sql(f"SHOW PARTITIONS {table}").collect():
        old = int(r.partition.removeprefix("version="))
        if old <= version - keep:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (version = {old})")
    return version


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """Rows of every published version: ``version``, ``is_current`` and the report's columns."""
    current = current_version(spark, table)
    rows = spark.table(table).where(F.col("version") <= current)
    return rows.select("version", (F.col("version") == current).alias("is_current"), *rows.drop("version").columns)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the current version."""
    return read_versions(spark, table).where("is_current").drop("version", "is_current")
