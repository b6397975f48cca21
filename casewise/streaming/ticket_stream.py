"""Clean each raw ticket CSV as it lands, with the fixed nine-column schema.

Every row-level step of the ticket cleaning is a projection or filter, so
cleaning a micro-batch is the same as cleaning each of its files alone; the
output is partitioned by source file and rewritten per file (dynamic
overwrite), so a replayed batch replaces rather than adds. The quality
ruleset is evaluated per file and stored per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewise.functions import parse_int
from casewise.operators import tickets as tk
from casewise.schemas import RAW_TICKETS, TICKET_COLUMNS
from casewise.sources.csv import NO_NULL_MARKER


def raw_ticket_files(spark: SparkSession, raw_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of raw ticket rows with ``source_file`` (the landed CSV's path)."""
    return (spark.readStream.schema(RAW_TICKETS)
            .option("header", True)
            .option("escape", '"')
            .option("nullValue", NO_NULL_MARKER)
            .option("multiLine", True)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .option("maxFilesPerTrigger", files_per_trigger)
            .csv(raw_root)
            .withColumn("source_file", F.col("_metadata.file_path")))


def _cleaned_with_source(raw: DataFrame) -> DataFrame:
    mapped = tk.apply_mapping(raw, keep=("source_file",))
    cleaned = tk.fix_priority(tk.valid_interactions(mapped))
    return cleaned.select(*TICKET_COLUMNS, "source_file")


def per_file_quality(raw: DataFrame, rules: list[tk.Rule] | None = None) -> DataFrame:
    """Quality results per source file: source_file, rule, observed, passed.

    One aggregate over the batch; a file whose rows are all dropped still
    reports a row count of 0.
    """
    rules = tk.DEFAULT_RULES if rules is None else rules
    kept = parse_int(F.col("num_interactions")) >= 0
    counts = raw.groupBy("source_file").agg(F.count_if(kept).alias("rows"))
    structs = []
    for r in rules:
        observed = F.lit(len(TICKET_COLUMNS)).cast("long") if r.metric == "ColumnCount" else F.col("rows")
        passed = F.lit(None).cast("boolean") if r.op is None else tk.compare(observed, r.op, r.threshold)
        structs.append(F.struct(F.lit(r.name).alias("rule"), observed.cast("long").alias("observed"),
                                passed.alias("passed")))
    return counts.select("source_file", F.inline(F.array(*structs)))


def stream_clean_ticket_files(raw: DataFrame, out_path: str, quality_path: str, checkpoint: str,
                              available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start the stream: one Parquet output per arriving file, quality results per file."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        (_cleaned_with_source(batch)
         .repartition("source_file")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file")
         .parquet(out_path))
        (per_file_quality(batch).withColumn("batch_id", F.lit(epoch_id))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id")
         .parquet(quality_path))

    writer = raw.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "60 seconds")
    return writer.start()


def read_cleaned_ticket_files(spark: SparkSession, out_path: str) -> DataFrame:
    """The stream's output as the nine warehouse columns."""
    return spark.read.parquet(out_path).select(*TICKET_COLUMNS)
