"""Raw log text of any size: files are read in splits, not whole.

The text reader cuts a file at the record separator, so each row is one piece and many
tasks share one file. Where a run of dashes is longer than the separator, a split may cut
it elsewhere than a reading from the start would; the spare dash stays outside the
captured fields either way. Equal rows are found by a distributed distinct, so
no task holds a whole file's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import strip_ws
from casewise.operators import log_records as lr
from casewise.schemas import CLEANED_LOGS, LOG_COLUMNS, SUPPORT_LOGS
from casewise.sources.logs import key_below


def log_piece_scan(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The record pieces of every file under ``path``: source_file (its path below ``path``) and record."""
    reader = spark.read.option("lineSep", lr.RECORD_SEPARATOR).option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    pieces = reader.text(path).select(key_below(F.col("_metadata.file_path"), path).alias("source_file"),
                                      strip_ws("value").alias("record"))
    return pieces.where("record <> ''")


def clean_pieces(pieces: DataFrame, distinct_by: list[str]) -> DataFrame:
    """Parse, type, filter and repair record pieces as the file job does; one row for each value of ``distinct_by``."""
    typed = (lr.parse_log_records(pieces, keep=["source_file"])
             .transform(lr.cast_log_types)
             .transform(lr.drop_unreadable_numbers)
             .transform(lr.valid_response_times)
             .transform(lr.fix_log_levels))
    return typed.select(*distinct_by).distinct()


def clean_large_log_files(spark: SparkSession, raw_root: str, glob: str = "*.log") -> DataFrame:
    """The rows of the file cleaning job for files too large to be read whole, with ``source_file``."""
    return clean_pieces(log_piece_scan(spark, raw_root, glob), CLEANED_LOGS.fieldNames())


def import_log_archive(spark: SparkSession, archive: str, out_path: str) -> None:
    """Clean one archive file that holds the records of many files, and write its distinct rows by day.

    A day with very many rows is written by several tasks; rows without a readable time
    have a partition of their own.
    """
    rows = clean_pieces(log_piece_scan(spark, archive), LOG_COLUMNS).withColumn("day", F.to_date("timestamp"))
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(out_path))


def read_log_archive(spark: SparkSession, path: str) -> DataFrame:
    """The imported rows: the 13 cleaned columns."""
    return spark.read.schema(SUPPORT_LOGS).option("basePath", path).parquet(path).select(*LOG_COLUMNS)
