"""Keep every day's log report current as log rows arrive.

Each micro-batch stores its sums by calendar day under its own id, so a batch that is
repeated after a failure replaces its sums. Then the reports whose window holds one of
the batch's days are written anew, late rows included, and so are those of days
that have come since. Every few batches all sums are added up into a snapshot, which
later refreshes start from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from casewise.operators.daily_reports import DAY_SUMS, add_day_sums, daily_log_reports, day_sums
from casewise.session import materialize

REPORTS = "section string, item string, metric string, value double, report_day date"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _replace(df: DataFrame, path: str, partition: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def stored_sums(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """Sums by day over all batches up to ``upto``: the last snapshot and what came after it, not yet added up."""
    schema = f"{DAY_SUMS}, batch_id long"
    snapshots = _stored(spark, f"{root}/snapshots", schema).where(F.col("batch_id") <= upto)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    changes = _stored(spark, f"{root}/changes", schema).where(F.col("batch_id").between(-1 if last is None else last + 1, upto))
    return snapshots.where(F.col("batch_id") == last).unionByName(changes).drop("batch_id") if last is not None else changes.drop("batch_id")


def stream_daily_log_reports(logs: DataFrame, root: str, checkpoint: str, first: dt.date, last: dt.date | None = None,
                             days: int = 30, available_now: bool = False, interval: str = "60 seconds",
                             snapshot_every: int = 20) -> StreamingQuery:
    """Start the stream; the report of each day from ``first`` to ``last`` (default: today) lands in ``<root>/reports``."""
    spark = logs.sparkSession

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        _replace(day_sums(batch).withColumn("batch_id", F.lit(epoch_id).cast("long")), f"{root}/changes", "batch_id")
        fresh = (_stored(spark, f"{root}/changes", f"{DAY_SUMS}, batch_id long")
                 .where((F.col("batch_id") == epoch_id) & (F.col("grouping") == "all")))
        until = last or dt.datetime.now(dt.timezone.utc).date()
        every = (spark.range(max(0, (until - first).days + 1))
                 .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("report_day")))
        touched = fresh.select(F.explode(F.sequence("date", F.date_add("date", days))).alias("report_day")).distinct()
        known = _stored(spark, f"{root}/reports", REPORTS).select("report_day").distinct()
        due = materialize(every.join(touched, "report_day", "left_semi").union(every.join(known, "report_day", "left_anti")).distinct())
        span = due.agg(F.min("report_day").alias("low"), F.max("report_day").alias("high")).first()
        if span.low is not None:
            sums = stored_sums(spark, root, epoch_id).where(
                F.col("date").between(F.lit(span.low - dt.timedelta(days=days)), F.lit(span.high)))
            _replace(daily_log_reports(sums, due, days).repartition("report_day"), f"{root}/reports", "report_day")
        if epoch_id % snapshot_every == snapshot_every - 1:
            whole = add_day_sums(stored_sums(spark, root, epoch_id))
            _replace(whole.withColumn("batch_id", F.lit(epoch_id).cast("long")), f"{root}/snapshots", "batch_id")

    writer = logs.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every stored report: report_day, section, item, metric, value."""
    return _stored(spark, f"{root}/reports", REPORTS).select("report_day", "section", "item", "metric", "value")
