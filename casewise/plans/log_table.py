"""The cleaned log table kept right under re-uploads: replace rows by source file.

Layout of a table folder::

    <table>/rows/source_file=<key>/part-*.parquet   cleaned rows of the applied upload
    <table>/uploads/part-*.parquet                  every applied upload (manifest)

Applying a batch of uploads:

1. keep, per object key, the batch's latest upload, and of those only the
   uploads newer than the one already applied for that key (the manifest);
2. clean them, adding one marker row per upload, so that an upload that
   yields no rows still produces its partition;
3. rewrite exactly those keys' partitions (dynamic partition overwrite), one
   file per source file, written by the task that read the file (no shuffle);
4. append the applied uploads to the manifest.

A crash between 3 and 4 is repaired by applying the same batch again, which
rewrites the same partitions. Re-applying any upload, or all of them, changes
nothing, and the order of application does not matter. Readers drop the
marker rows; no join is needed to read the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from casewise.operators import log_records as lr
from casewise.plans.log_cleaning import read_uploads
from casewise.schemas import CLEANED_LOGS, SUPPORT_LOGS
from casewise.session import stored, work_dir

MANIFEST_SCHEMA = "source_file string, file_id bigint, uploaded_at timestamp_ntz"
ROW_SCHEMA = T.StructType(
    SUPPORT_LOGS.fields
    + [T.StructField("upload_id", T.LongType()), T.StructField("uploaded_at", T.TimestampNTZType()),
       T.StructField("marker", T.BooleanType()), T.StructField("source_file", T.StringType())])


def _manifest(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table}/uploads")
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def applied_uploads(spark: SparkSession, table: str) -> DataFrame:
    """Per source file, the upload currently applied: source_file, file_id, uploaded_at."""
    return (_manifest(spark, table).groupBy("source_file")
            .agg(F.max(F.struct("uploaded_at", "file_id")).alias("a"))
            .select("source_file", F.col("a.file_id").alias("file_id"), F.col("a.uploaded_at").alias("uploaded_at")))


def pending_uploads(spark: SparkSession, uploads: DataFrame, table: str) -> DataFrame:
    """The batch's latest upload per key, kept only when newer than the applied one."""
    batch = uploads.select("object_key", "file_id", "uploaded_at")
    applied = applied_uploads(spark, table)
    newer_or_same = ((F.col("a.source_file") == F.col("b.object_key"))
                     & (F.struct(F.col("a.uploaded_at"), F.col("a.file_id"))
                        >= F.struct(F.col("b.uploaded_at"), F.col("b.file_id"))))
    known = batch.alias("b").join(applied.alias("a"), newer_or_same, "left_semi").select("object_key", "file_id")
    return lr.latest_uploads(uploads).join(stored(known, "known-uploads"), ["object_key", "file_id"], "left_anti")


def cleaned_rows_with_markers(todo: DataFrame) -> DataFrame:
    """Cleaned rows of each upload plus one marker row per upload, made inside each file's row."""
    entries = F.concat(
        F.transform(lr.distinct_cleaned_records(F.col("content")),
                    lambda k: F.struct(k.alias("key"), F.lit(False).alias("marker"))),
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(True).alias("marker"))))
    rows = todo.select(F.col("object_key").alias("source_file"), F.col("file_id").alias("upload_id"),
                       "uploaded_at", F.inline(entries))
    return rows.select(*lr.decode_record_key(F.col("key")), "upload_id", "uploaded_at", "marker", "source_file")


def apply_log_uploads(spark: SparkSession, uploads: DataFrame, table: str) -> None:
    """Apply a batch of uploads (file_id, object_key, uploaded_at, content) to the table.

    Uploads that arrive in fewer splits than there are cores are spread before they are cleaned.
    """
    todo = pending_uploads(spark, uploads, table)
    (cleaned_rows_with_markers(lr.spread_uploads(todo))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file")
     .parquet(f"{table}/rows"))
    # The choice of uploads is stored, so the same ones are selected again; only
    # their metadata columns are scanned.
    (todo.select(F.col("object_key").alias("source_file"), "file_id", "uploaded_at")
     .write.mode("append").parquet(f"{table}/uploads"))


def run_upsert_logs_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every upload to a new log table, then apply them all again; read the table."""
    table = work_dir(spark, "log-table")
    uploads = read_uploads(spark, tables_dir)
    apply_log_uploads(spark, uploads, table)
    apply_log_uploads(spark, uploads, table)
    return read_log_table(spark, table)


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    """Current rows: source_file and the 13 cleaned columns."""
    try:
        rows = spark.read.schema(ROW_SCHEMA).parquet(f"{table}/rows")
    except AnalysisException:
        return spark.createDataFrame([], CLEANED_LOGS)
    return rows.where(~F.col("marker")).select(*CLEANED_LOGS.fieldNames())
