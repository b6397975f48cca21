"""Keep the ticket and log report tables current as warehouse rows arrive.

Each micro-batch contributes mergeable partial aggregates (counts and sums
per report group) that are added to the running state of the previous
batch; the new state is stored under the batch's id, so a replayed batch
recomputes the same state and nothing is counted twice after a restart. On
every refresh the report table is overwritten with the shaped state. A state
holds one row per report group, far smaller than the rows it summarises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from casewise.operators import log_reports as lrep
from casewise.operators import ticket_reports as trep
from casewise.session import materialize

REPORT_SCHEMA = "section string, item string, metric string, value double"


def warehouse_rows(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Stream of appended warehouse rows from Parquet files landing in ``folder``."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", True)
            .parquet(folder))


def _refresh(spark: SparkSession, partials: DataFrame, epoch_id: int, root: str, name: str,
             merge, shape) -> None:
    """Fold one micro-batch into the running state and rewrite the report table.

    The state after batch ``e`` is stored under ``batch_id=e`` and equals the
    state of the latest earlier batch plus this batch's partials, merged. A
    replayed batch recomputes the same state from the same earlier state, so
    nothing is counted twice, and every refresh reads one state (one row per
    report group) rather than all earlier batches.
    """
    path = f"{root}/state/{name}"
    schema = partials.schema.add("batch_id", "long")
    try:
        states = spark.read.schema(schema).parquet(path)
        previous_id = states.where(F.col("batch_id") < epoch_id).agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        states, previous_id = None, None
    if previous_id is None:
        combined = partials
    else:
        combined = partials.unionByName(states.where(F.col("batch_id") == previous_id).drop("batch_id"))
    state = materialize(merge(combined))
    (state.withColumn("batch_id", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    shape(state).repartition(1).write.mode("overwrite").parquet(f"{root}/{name}")


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def refresh_reports(tickets: DataFrame, logs: DataFrame, root: str, checkpoint_root: str,
                    as_of: dt.date, days: int = 30, available_now: bool = False,
                    interval: str = "60 seconds") -> list[StreamingQuery]:
    """Start both refresh streams; report tables land in ``<root>/tickets`` and ``<root>/logs``."""
    spark = tickets.sparkSession

    def tickets_batch(batch: DataFrame, epoch_id: int) -> None:
        _refresh(spark, trep.ticket_groups(batch), epoch_id, root, "tickets",
                 trep.merge_ticket_groups, trep.shape_ticket_report)

    def logs_batch(batch: DataFrame, epoch_id: int) -> None:
        recent = lrep.lookback_filter(batch, days, as_of)
        _refresh(spark, lrep.log_report_partials(recent), epoch_id, root, "logs",
                 lrep.merge_log_partials, lrep.shape_log_report)

    return [
        _start(tickets, tickets_batch, f"{checkpoint_root}/tickets", available_now, interval),
        _start(logs, logs_batch, f"{checkpoint_root}/logs", available_now, interval),
    ]


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both report tables as (report, section, item, metric, value)."""
    parts = []
    for report, name in (("tickets", "tickets"), ("logs", "logs")):
        try:
            df = spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/{name}")
        except AnalysisException:
            df = spark.createDataFrame([], REPORT_SCHEMA)
        parts.append(df.select(F.lit(report).alias("report"), "section", "item", "metric", "value"))
    return parts[0].unionByName(parts[1])
