"""Raw ticket CSV files: header row, double-quote quoting, every column text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.schemas import RAW_TICKETS

# Only unquoted empty fields are NULL; the reader's text marker for NULL is set
# to a lone NUL character, which ticket text does not contain.
NO_NULL_MARKER = "\u0000"


def csv_scan(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """All raw ticket CSVs under ``path`` (a folder, searched recursively, or one file).

    No type inference: the fixed ten-column text schema is given. An unquoted
    empty field reads as NULL and a quoted one (``""``) as the empty string;
    no other text is taken for NULL. ``escape='"'`` reads doubled quotes inside a quoted
    field as one quote, so a comma or quote in free text cannot shift columns.
    """
    return (spark.read
            .schema(RAW_TICKETS)
            .option("header", True)
            .option("escape", '"')
            .option("nullValue", NO_NULL_MARKER)
            .option("multiLine", multiline)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .csv(path))
