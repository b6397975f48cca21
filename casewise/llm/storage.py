"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewise.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the work folder and read it back.

    Joins with the result are planned with its real size: Spark broadcasts it
    if it is small, and the rows on the other side then stay where they are.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
