"""Clean raw log files as they arrive.

The stream's rows are uploads (file_id, object_key, uploaded_at, content):
either Parquet batches of uploads dropped into a folder, or raw ``.log``
files read whole. Every micro-batch is applied to the cleaned log table with
:func:`casewise.plans.log_table.apply_log_uploads`, which is idempotent, so
the at-least-once replay of a batch after a failure adds nothing; the
checkpoint records which input files are done, so a restart resumes where
the stream stopped. No watermark is used: a late file is still cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casewise.plans.log_table import apply_log_uploads
from casewise.schemas import LOG_UPLOADS
from casewise.sources.logs import log_text_stream


def upload_batches(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of upload rows from Parquet files landing in ``folder`` (oldest first)."""
    return (spark.readStream.schema(LOG_UPLOADS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", True)
            .parquet(folder))


def raw_log_files(spark: SparkSession, raw_root: str, files_per_trigger: int = 100) -> DataFrame:
    """Stream of raw ``.log`` files under ``raw_root``, one upload row per file."""
    return log_text_stream(spark, raw_root, files_per_trigger=files_per_trigger)


def stream_clean_log_files(uploads: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start the cleaning stream: each micro-batch's uploads are applied to ``table``."""
    spark = uploads.sparkSession

    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_log_uploads(spark, batch, table)

    writer = uploads.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "60 seconds")
    return writer.start()
