"""Cleaned log rows merged into few files per day, while one source file can still be replaced.

Cleaning writes one small output for each source file. Those outputs are merged into the
days they belong to: every changed day is written anew as the next generation, with the rows
of other source files taken over. A published list says which generation of each day
counts. Readers go by that list, so they see each row once at any moment: all changes
of a merge or none. The outputs and the generations it replaced are dropped afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import file_day
from casewise.operators.log_records import clean_logs, latest_uploads
from casewise.plans.report_versions import create_report_table, current_version, publish_report, read_current
from casewise.schemas import CLEANED_LOGS, LOG_COLUMNS
from casewise.session import stored
from casewise.sources.warehouse import create_partitioned_table, replace_partitions

UNDATED = "undated"
# Text bytes that one task writes into one file; Parquet stores them in a fraction of that.
FILE_BYTES = 2 << 30


def create_compact_logs(spark: SparkSession, db: str) -> None:
    """Create the tables for outputs, merged rows and the list of current generations."""
    create_partitioned_table(spark, f"{db}.log_outputs", "support_logs", {"source_file": "STRING"}, "batch")
    create_partitioned_table(spark, f"{db}.merged_logs", "support_logs", {"source_file": "STRING"}, "day_version")
    create_report_table(spark, f"{db}.merged_days", "file_day STRING, day_version STRING")


def day_of(source_file: Column) -> Column:
    return F.coalesce(file_day(source_file).cast("string"), F.lit(UNDATED))


def _current_rows(spark: SparkSession, db: str) -> DataFrame:
    """Merged rows that count. The list holds one row a day, so it is broadcast and prunes the partitions read."""
    days = read_current(spark, f"{db}.merged_days").select("day_version")
    return spark.table(f"{db}.merged_logs").join(F.broadcast(days), "day_version", "left_semi")


def add_uploads(spark: SparkSession, db: str, uploads: DataFrame) -> None:
    """Clean the latest of the given uploads of each file and merge them; a file without rows is cleared."""
    batch = str(current_version(spark, f"{db}.merged_days") + 1)
    outputs = clean_logs(latest_uploads(uploads), keep_empty=True).withColumn("batch", F.lit(batch))
    replace_partitions(outputs, f"{db}.log_outputs")
    merge_outputs(spark, db, batch)


def merge_outputs(spark: SparkSession, db: str, batch: str) -> None:
    """Merge one batch of outputs into their days. Started again after a stop, it gives the same result."""
    outputs = spark.table(f"{db}.log_outputs").where(F.col("batch") == batch)
    changed = stored(outputs.select("source_file", day_of(F.col("source_file")).alias("file_day")).distinct(), "changed-files")
    days = changed.select("file_day").distinct()
    old = _current_rows(spark, db).withColumn("file_day", day_of(F.col("source_file")))
    kept = old.join(days, "file_day", "left_semi").join(changed.select("source_file"), "source_file", "left_anti")
    fresh = outputs.where(F.col("response_time").isNotNull()).withColumn("file_day", day_of(F.col("source_file")))
    columns = ["file_day", *CLEANED_LOGS.fieldNames()]
    merged = kept.select(*columns).unionByName(fresh.select(*columns))
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in LOG_COLUMNS), F.lit(0))
    files = merged.groupBy("file_day").agg(F.ceil(F.sum(size) / FILE_BYTES).alias("files"))
    version = F.concat_ws("#", "file_day", F.lit(batch))
    share = F.pmod(F.xxhash64("source_file"), F.greatest("files", F.lit(1)))
    rows = merged.join(F.broadcast(files), "file_day").withColumn("share", share).repartition("file_day", "share")
    replace_partitions(rows.withColumn("day_version", version), f"{db}.merged_logs")
    before = stored(read_current(spark, f"{db}.merged_days").select("file_day", "day_version"), "merged-days")
    now = before.join(days, "file_day", "left_anti").unionByName(files.select("file_day", version.alias("day_version")))
    publish_report(spark, f"{db}.merged_days", now, keep=1)
    for r in before.join(days, "file_day", "left_semi").toLocalIterator():
        spark.sql(f"ALTER TABLE {db}.merged_logs DROP IF EXISTS PARTITION (day_version = '{r.day_version}')")
    spark.sql(f"ALTER TABLE {db}.log_outputs DROP IF EXISTS PARTITION (batch = '{batch}')")


def read_merged_logs(spark: SparkSession, db: str) -> DataFrame:
    """The merged rows with their source_file."""
    return _current_rows(spark, db).select(*CLEANED_LOGS.fieldNames())


def merged_days(spark: SparkSession, db: str) -> DataFrame:
    """Per day of the source files (NULL if undated): source_files, rows and the data_files that hold them."""
    rows = (spark.table(f"{db}.merged_logs").select("source_file", "day_version", F.col("_metadata.file_path").alias("path"))
            .join(F.broadcast(read_current(spark, f"{db}.merged_days").select("day_version")), "day_version", "left_semi"))
    return rows.groupBy(file_day(F.col("source_file")).alias("file_day")).agg(
        F.count_distinct("source_file").alias("source_files"), F.count("*").alias("rows"), F.count_distinct("path").alias("data_files"))
