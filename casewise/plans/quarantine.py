"""Rejected records kept with their reason, so that they can be examined, repaired and loaded again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import parse_int
from casewise.operators.log_records import LOG_RECORD_PATTERN, latest_uploads, record_groups, record_pieces
from casewise.plans.log_cleaning import LATEST_PIECES_SQL, RECORD_OUTCOME_SQL, read_uploads
from casewise.schemas import RAW_TICKET_COLUMNS
from casewise.session import work_dir
from casewise.sources.tables import read_table

QUARANTINE_COLUMNS = ["dataset", "source_file", "reason", "record"]


def rejection(piece: Column) -> Column:
    """Why cleaning drops a piece of a log file; NULL if it does not, or only as a repeated record."""
    groups = record_groups(piece)
    time, cpu = groups[6].try_cast("bigint"), groups[7].try_cast("double")
    return (F.when(~piece.rlike(LOG_RECORD_PATTERN), "malformed")
            .when(time.isNull() | cpu.isNull(), "malformed")
            .when(time < 0, "negative_response_time"))


def rejected_log_records(uploads: DataFrame) -> DataFrame:
    """The rejected pieces of every file (pass one upload per key), found inside the file's own row."""
    pieces = F.transform(record_pieces(F.col("content")), lambda p: F.struct(rejection(p).alias("reason"), F.array(p).alias("record")))
    return uploads.select(F.lit("support-logs").alias("dataset"), F.col("object_key").alias("source_file"),
                          F.inline(F.filter(pieces, lambda p: p["reason"].isNotNull())))


def rejected_tickets(raw: DataFrame) -> DataFrame:
    """The raw ticket rows without a valid interaction count; ``record`` holds their ten values, NULLs kept."""
    valid = F.coalesce(parse_int(F.col("num_interactions")) >= 0, F.lit(False))
    return raw.where(~valid).select(
        F.lit("support-tickets").alias("dataset"), F.lit(None).cast("string").alias("source_file"),
        F.lit("bad_interactions").alias("reason"), F.array(*RAW_TICKET_COLUMNS).alias("record"))


def quarantine(uploads: DataFrame, tickets: DataFrame, path: str) -> None:
    """Write the rejected records of the latest uploads and of the raw tickets, partitioned by dataset.

    A rerun replaces what an earlier one wrote for a dataset, unless that has no rejected records now.
    """
    rejected = rejected_log_records(latest_uploads(uploads)).unionByName(rejected_tickets(tickets))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset").parquet(path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    schema = "source_file string, reason string, record array<string>, dataset string"
    return spark.read.schema(schema).parquet(path).select(*QUARANTINE_COLUMNS)


def run_quarantine_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every rejected log record and ticket row; read them back."""
    out = work_dir(spark, "quarantine")
    quarantine(read_uploads(spark, tables_dir), read_table(spark, tables_dir, "ticket_rows"), out)
    return read_quarantine(spark, out)


QUARANTINE_REJECTED_RECORDS_SQL = f"""
SELECT 'support-logs' AS dataset, source_file,
       CASE outcome WHEN 'negative' THEN 'negative_response_time' ELSE outcome END AS reason, [record] AS record
FROM (SELECT source_file, record, {RECORD_OUTCOME_SQL} AS outcome FROM ({LATEST_PIECES_SQL})) WHERE outcome <> 'valid'
UNION ALL
SELECT 'support-tickets', NULL, 'bad_interactions', [{', '.join(RAW_TICKET_COLUMNS)}]
FROM ticket_rows
WHERE NOT coalesce(CASE WHEN regexp_full_match(num_interactions, '-?[0-9]+') THEN TRY_CAST(num_interactions AS INTEGER) END >= 0, false)
"""
