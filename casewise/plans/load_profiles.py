"""Profiles of the warehouse columns, day by day, to notice a column that empties or a day loaded twice.

A day is profiled once, when it is loaded; it is judged by the stored profiles of the
days before it, whose rows are not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.functions import is_blank
from casewise.session import work_dir
from casewise.sources.tables import read_table

# The column whose date is a row's day.
DAY_OF = {"support_tickets": "created_at", "support_logs": "timestamp"}
PROFILE = "table_name string, day date, column_name string, rows long, filled long, distinct_values long"
DAYS_BEFORE = 7
LEAST_SHARE, MOST_SHARE = 0.5, 1.5
# Sketches of 2^14 cells: few values are counted exactly, many with a standard deviation below 1 %.
SKETCH_SIZE = 14


def profile_days(rows: DataFrame, table_name: str, time: str) -> DataFrame:
    """Per day and column: rows, values that are neither NULL nor blank text, and about how many distinct ones.

    One aggregate of mergeable counts and sketches, so a day with most of the rows is still
    summed up where its rows lie. Rows without a day are left out.
    """
    counts, per_column = [F.count("*").alias("rows")], []
    for i, field in enumerate(rows.schema.fields):
        c = F.col(f"`{field.name}`")
        value = F.when(~is_blank(c), c) if isinstance(field.dataType, T.StringType) else c
        sketch = F.hll_sketch_agg(value.cast("string"), F.lit(SKETCH_SIZE))
        distinct = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")
        counts += [F.count(value).alias(f"filled_{i}"), distinct.alias(f"distinct_{i}")]
        per_column.append(F.struct(F.lit(field.name).alias("column_name"), F.col("rows"), F.col(f"filled_{i}").alias("filled"),
                                   F.col(f"distinct_{i}").alias("distinct_values")))
    days = rows.where(F.col(time).isNotNull()).groupBy(F.to_date(time).alias("day")).agg(*counts)
    return days.select(F.lit(table_name).alias("table_name"), "day", F.inline(F.array(*per_column)))


def judge_days(profiles: DataFrame) -> DataFrame:
    """Add ``usual_filled``, the mean of the seven calendar days before that have rows, and ``passed``.

    A column passes if its filled values are between half and one and a half times
    the usual number; NULL without days to compare with.
    """
    number = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    before = Window.partitionBy("table_name", "column_name").orderBy(number).rangeBetween(-DAYS_BEFORE, -1)
    usual = F.avg("filled").over(before)
    within = (F.col("filled") >= LEAST_SHARE * F.col("usual_filled")) & (F.col("filled") <= MOST_SHARE * F.col("usual_filled"))
    return profiles.withColumn("usual_filled", usual).withColumn("passed", within)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE).parquet(path).select(*[c.split()[0] for c in PROFILE.split(", ")])


def store_profiles(profiles: DataFrame, path: str) -> None:
    """Store the profiles of some days; those of the same table and day are replaced."""
    (profiles.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name", "day").parquet(path))


def check_days(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Verdicts on the stored days from ``first`` to ``last`` (default: all), from their profiles alone."""
    profiles = _stored(spark, path)
    if first:
        profiles = profiles.where(F.col("day") >= F.lit(first - dt.timedelta(days=DAYS_BEFORE)))
    if last:
        profiles = profiles.where(F.col("day") <= F.lit(last))
    judged = judge_days(profiles)
    return judged.where(F.col("day") >= F.lit(first)) if first else judged


def run_profile_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile and judge every day of both warehouse tables; failed checks are published beside the profiles."""
    out = work_dir(spark, "profiles")
    for name, time in DAY_OF.items():
        store_profiles(profile_days(read_table(spark, tables_dir, name), name, time), f"{out}/profiles")
    verdicts = check_days(spark, f"{out}/profiles")
    verdicts.where("not passed").write.parquet(f"{out}/failed")
    return verdicts
