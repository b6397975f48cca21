"""Document fingerprints by winnowing.

Every run of ``GRAM`` words gets a hash. Of each window of ``WINDOW``
neighbouring hashes the smallest is kept, the rightmost if several are equal,
with its position. Two texts that share a run of ``GRAM + WINDOW - 1`` words
therefore share at least one kept hash. Everything is built from Spark column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.text import SPACES, whole_text
from casewise.session import materialize
from casewise.sources.tables import read_table

# Both are powers of two: hashes of runs and minima of windows are built by doubling.
GRAM = 4
WINDOW = 8

_POSITIONS = 2**31 - 1


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, F.lit(by + 1), F.greatest(F.size(values) - by, F.lit(0)))


def _doubled(values: Column, width: int, join) -> Column:
    """Combine each ``width`` neighbours; places too near the end combine what is there."""
    step = 1
    while step < width:
        values = _paired(values, step, join)
        step *= 2
    return values


def _paired(values: Column, step: int, join) -> Column:
    # The one-element array holds the values once, though the pairing uses them twice.
    pairs = F.transform(F.array(values), lambda v: F.zip_with(v, _shifted(v, step), join))
    return F.element_at(pairs, 1)


def winnow(text: str | Column) -> Column:
    """Kept hashes of a text, an array of longs in order of position.

    Each holds a 31-bit hash in its upper bits and the position, counted down
    from 2**31 - 1, in its lower bits: the smallest value of a window is then
    the smallest hash at its rightmost place. A text of fewer than ``GRAM``
    words, or none, has one hash, that of all its words. Nulls count as empty.
    """
    words = F.split(F.btrim(whole_text(text), F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    hashes = _doubled(F.transform(words, lambda w: F.xxhash64(w)), GRAM, lambda a, b: F.xxhash64(a, b))
    grams = F.element_at(F.transform(
        F.array(hashes), lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - (GRAM - 1), F.lit(1)))), 1)
    placed = F.transform(grams, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 31)
                         + (F.lit(_POSITIONS).cast("long") - i))
    minima = _doubled(placed, WINDOW, lambda a, b: F.least(a, b))
    return F.element_at(F.transform(F.array(minima), lambda m: F.array_distinct(
        F.slice(m, F.lit(1), F.greatest(F.size(m) - (WINDOW - 1), F.lit(1))))), 1)


def kept_hashes(winnowed: Column) -> Column:
    """The distinct hashes of :func:`winnow`, without positions."""
    return F.array_distinct(F.transform(winnowed, lambda v: F.shiftright(v, 31)))


def fingerprint_text(winnowed: Column) -> Column:
    """``hash:position`` for each kept hash, comma-joined; the hash in hexadecimal."""
    return F.array_join(F.transform(winnowed, lambda v: F.concat(
        F.hex(F.shiftright(v, 31)), F.lit(":"),
        (F.lit(_POSITIONS).cast("long") - v.bitwiseAND(F.lit(_POSITIONS))).cast("string"))), ",")


def likeness(left: Column, right: Column) -> Column:
    """Share of kept hashes that two texts have in common (0 to 1), from :func:`kept_hashes`."""
    return F.size(F.array_intersect(left, right)) * 2 / (F.size(left) + F.size(right))


def next_keys(docs: DataFrame, key: str, *carried: str) -> DataFrame:
    """For each key the next smaller one; the largest follows the smallest.

    Returns ``key``, ``next_key`` and the ``carried`` columns of the row. Keys
    are range-partitioned and looked up within partitions; only the ends of the
    partitions, one row each, are sorted together. Null keys are left out.
    """
    ranged = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), *carried).repartitionByRange("key")
    ranged = materialize(ranged.withColumn("range", F.spark_partition_id()))
    ends = ranged.groupBy("range").agg(F.min("key").alias("lowest"), F.max("key").alias("highest"))
    every = Window.partitionBy()
    after = F.coalesce(F.lag("highest").over(Window.orderBy("lowest")), F.max("highest").over(every))
    ends = ends.select(F.col("range").alias("of_range"), after.alias("range_next"))
    inside = F.lag("key").over(Window.partitionBy("range").orderBy("key"))
    return (ranged.withColumn("lower", inside).join(F.broadcast(ends), F.col("range") == F.col("of_range"))
            .select("key", F.coalesce("lower", "range_next").alias("next_key"), *carried))


def with_spliced_text(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each text, an edited version of it, and the hashes of the text after it.

    In the edited version the last third of the code points, rounded down, gives
    way to as many from the start of the next text (all of it, if shorter).
    Texts follow each other by descending ``key``, and the first follows the last.

    Returns ``key``, ``text``, ``edited`` and ``next_hashes``. Keys are taken to
    be unique and not null; rows without a key are left out, and of rows that
    share a key one is kept, that with the smallest text. A single document
    follows itself.
    """
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    links = next_keys(rows.withColumn("size", F.char_length("text")), "key", "size").select(
        F.col("next_key").alias("of_key"), F.col("key").alias("before"), F.floor(F.col("size") / 3).alias("wanted"))
    heads = rows.join(links, F.col("key") == F.col("of_key")).select(
        F.col("before"), F.left("text", F.col("wanted").cast("int")).alias("head"),
        kept_hashes(winnow("text")).alias("next_hashes"))
    kept = F.char_length("text") - F.floor(F.char_length("text") / 3)
    return rows.join(heads, F.col("key") == F.col("before")).select(
        "key", "text", F.concat(F.left("text", kept.cast("int")), F.col("head")).alias("edited"), "next_hashes")


def run_winnowed_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = (with_spliced_text(docs)
            .select("key", F.char_length("text").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"),
                    winnow("text").alias("own"), winnow("edited").alias("changed"), "next_hashes")
            .withColumn("own_hashes", kept_hashes(F.col("own"))))
    return rows.select(
        F.col("key").alias("doc_id"), "n_chars", "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own_hashes"), kept_hashes(F.col("changed"))).alias("near_edited"),
        likeness(F.col("own_hashes"), F.col("next_hashes")).alias("near_next"))
