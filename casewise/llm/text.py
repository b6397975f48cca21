"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = "\x20\t\n\x0b\x0c\r"


def whole_text(text: str | Column) -> Column:
    """The text, or the empty text for a null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def count_words(text: str | Column) -> Column:
    """Number of words (long); 0 for a null or blank text."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")
