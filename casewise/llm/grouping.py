"""Connected groups of linked items, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from casewise.session import materialize

# Rows of one frequent key are joined in this many parts.
SALTS = 16


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left join of ``rows`` to ``lookup`` (one row per ``key``), for keys that may hold many rows.

    The lookup is repeated once per salt, so the rows of one key go to several
    tasks. Null keys match each other.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    right = lookup.withColumn("salt", salts).withColumnsRenamed({key: "lookup_key", "salt": "lookup_salt"})
    left = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(SALTS)).cast("int"))
    same = F.col(key).eqNullSafe(F.col("lookup_key")) & (F.col("salt") == F.col("lookup_salt"))
    if isinstance(rows.schema[key].dataType, ArrayType):
        # Arrays are slow to compare: both sides are sorted by their hashes, and only equal ones need it.
        left = left.withColumn("hash", F.xxhash64(key))
        right = right.withColumn("lookup_hash", F.xxhash64("lookup_key"))
        same = (F.col("hash") == F.col("lookup_hash")) & same
    return left.join(right, same, "left").drop("hash", "salt", "lookup_hash", "lookup_key", "lookup_salt")


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest item that each linked item can reach.

    ``links`` has columns ``a`` and ``b`` (long, not null; either order, repeats
    allowed). Returns ``item`` and ``group``, one row per item that is not the
    smallest of its group; unlinked items are left out.

    Alternates two steps until nothing changes: every item passes its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. Long
    chains shrink by a constant factor per round. Each round is written to the
    checkpoint folder, which cuts the lineage.
    """
    larger_first = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(larger_first(links.where("a <> b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select(F.col("a").alias("item"), F.least("a", "low").alias("low"))
        large = (both.join(lowest, F.col("a") == F.col("item")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lows = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "item")
        small = large.join(lows, F.col("a") == F.col("item"))
        edges = materialize(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                            .where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("group"))
        before = now
