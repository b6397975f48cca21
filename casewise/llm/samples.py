"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(key: str) -> Column:
    """True for the quarter of documents that no model may learn from, chosen by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, text: str, per_label: int,
                    key: str = "doc_id") -> list[tuple[object, str]]:
    """About ``per_label`` (label, text) pairs of each label, chosen by a hash of key and text.

    Counts the rows of each label first, then keeps the matching share of each.
    Copies of a text are drawn one by one, as their keys differ. No label gives
    more than twice ``per_label`` pairs, and none takes the room of another.
    Rows without a label or text are left out. The number of labels is taken to
    be small: one row for each reaches the driver, besides the sample.
    """
    usable = docs.select(F.col(label).alias("label"), F.col(text).alias("text"),
                         F.xxhash64(key, text).alias("draw")).dropna()
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if not counts:
        return []
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col("label") == F.lit(value), min(1.0, per_label / count)).otherwise(share)
    drawn = F.pmod("draw", F.lit(1_000_003)) / 1_000_003
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    chosen = usable.where(drawn < share).withColumn("place", place).where(F.col("place") <= 2 * per_label)
    return [(r["label"], r["text"]) for r in chosen.orderBy("label", "place").collect()]


def drawn_keys(labels: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """Keys of about ``per_label`` rows of each label, at most twice as many, chosen by a hash of the key.

    Needs no text, so a few thousand keys can be drawn from any number of rows before the
    texts are read. Rows without a label or key are left out.
    """
    usable = labels.select(F.col(label).alias("label"), F.col(key), F.xxhash64(key).alias("draw")).dropna()
    counts = usable.groupBy("label").agg(F.count("*").alias("of_label")).withColumnRenamed("label", "same_label")
    share = F.pmod("draw", F.lit(1_000_003)) / 1_000_003 < per_label / F.col("of_label")
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", key))
    return (usable.join(counts, F.col("label") == F.col("same_label")).where(share)
            .withColumn("place", place).where(F.col("place") <= 2 * per_label).select(key).distinct())
