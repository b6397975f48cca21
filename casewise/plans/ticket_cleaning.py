"""Batch ticket cleaning: raw ticket text -> one snappy Parquet file, with quality results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.utils import AnalysisException

from casewise.operators import ticket_reports as tr
from casewise.operators import tickets as tk
from casewise.schemas import CLEANED_TICKETS
from casewise.session import work_dir
from casewise.sources.csv import csv_scan
from casewise.sources.sinks import parquet_compact_sink
from casewise.sources.tables import read_table


def clean_ticket_frame(spark: SparkSession, raw: DataFrame, out_path: str,
                       quality_path: str | None = None, fixed_schema: bool = False,
                       rules: list[tk.Rule] | None = None, files: int = 1) -> DataFrame:
    """Clean raw tickets and write them as one snappy Parquet file (none if no rows).

    The quality rules are evaluated from the row count observed during the
    write (no second pass over the data), published to ``quality_path`` when
    given, and returned. A failing rule never blocks the write.
    """
    cleaned = tk.clean_tickets(raw, fixed_schema=fixed_schema)
    if cleaned.isEmpty():
        rows = 0
    else:
        obs = Observation("ticket_quality")
        parquet_compact_sink(cleaned, out_path, files=files, mode="append", observation=obs)
        rows = int(obs.get["rows"])
    results = tk.quality_results(spark, len(cleaned.columns), rows, rules)
    if quality_path:
        results.write.mode("append").parquet(quality_path)
    return results


def read_cleaned_tickets(spark: SparkSession, path: str) -> DataFrame:
    """The cleaning job's output; an empty nine-column frame when it wrote nothing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], CLEANED_TICKETS)


def clean_ticket_files(spark: SparkSession, raw_prefix: str, out_path: str,
                       quality_path: str | None = None) -> DataFrame:
    """Clean every raw ticket CSV under ``raw_prefix`` (recursively) into ``out_path``."""
    return clean_ticket_frame(spark, csv_scan(spark, raw_prefix, multiline=True), out_path, quality_path)


def run_clean_ticket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole raw ticket set, write one Parquet file, read it back."""
    out = work_dir(spark, "clean-ticket-rows")
    clean_ticket_frame(spark, read_table(spark, tables_dir, "ticket_rows"), f"{out}/tickets",
                       quality_path=f"{out}/quality")
    return read_cleaned_tickets(spark, f"{out}/tickets")


def run_apply_ticket_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and renamed raw ticket columns, every row kept."""
    return tk.apply_mapping(read_table(spark, tables_dir, "ticket_rows"))


def run_find_blank_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ticket columns blank in every row (as read by the ticket job)."""
    raw = read_table(spark, tables_dir, "ticket_rows")
    return tk.find_blank_fields(raw.withColumnRenamed("IssUeCat", "issuecat"))


def run_fix_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw priority value is repaired, with row counts."""
    return tk.priority_repair_counts(read_table(spark, tables_dir, "ticket_rows"))


def run_ticket_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day: raw rows, dropped, kept and repaired-priority counts."""
    return tk.ticket_cleaning_audit(read_table(spark, tables_dir, "ticket_rows"))


def run_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw tickets, publish the results of the quality rules, and read them back."""
    out = work_dir(spark, "ticket-quality")
    clean_ticket_frame(spark, read_table(spark, tables_dir, "ticket_rows"), f"{out}/tickets", f"{out}/results")
    return spark.read.parquet(f"{out}/results")


def run_ticket_kpis_from_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket KPIs computed straight from the raw rows, cleaned as the ticket job does."""
    cleaned = tk.clean_tickets(read_table(spark, tables_dir, "ticket_rows"), fixed_schema=True)
    return tr.ticket_kpis(cleaned)
