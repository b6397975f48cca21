"""Mixing sources to target weights over the course of training.

Each source has a weight schedule: a weight at the start and one at the end of
training, linear in between. The integral of the schedule is the source's
weight in the whole mix, which fixes how many words the mix takes from it. A
document's place in its source's own word stream is then turned into a training
position by inverting the source's cumulative demand, and documents are sorted
by that position across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.text import count_words
from casewise.sources.tables import read_table

# (weight at the start, weight at the end), given to the sources in order of
# their names and repeated. Their means are 3, 1 and 2: the first group fades
# out, the last one grows.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
EPOCHS = 1.5
MAX_REPEATS = 2.0
# Each source's stream is summed in this many parts, so no task holds a whole source.
STREAM_PARTS = 1024


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   epochs: float = EPOCHS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources are
    ordered by code point, null last, and get the schedules in turn. Together
    they share ``epochs`` times all words in proportion to their mean weights;
    a source stops at ``max_repeats`` times its size and its excess goes to the
    others, until none is above. Adds ``start_weight``, ``end_weight`` and
    ``target``. An empty source has target 0.

    The windows run over one row per source, never over documents.
    """
    n = len(schedules)
    ranked = sizes.withColumn(
        "turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % n)
    turns = [(i + 1) % n for i in range(n)]

    def by_turn(end: int):
        picked = F.lit(None).cast("double")
        for turn, schedule in zip(turns, schedules):
            picked = F.when(F.col("turn") == turn, F.lit(float(schedule[end]))).otherwise(picked)
        return picked

    weighted = (ranked.withColumn("start_weight", by_turn(0)).withColumn("end_weight", by_turn(1))
                .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
                .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
                .withColumn("full_at", F.col("cap") / F.col("weight")))
    # With a common level L each source takes min(cap, L * weight). Sources fill up in
    # the order of cap / weight; L is fixed by the first one that does not fill up.
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(epochs))
              - F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    levelled = weighted.withColumn("level", level)
    # From that source on the level only falls, so it is the highest that leaves its source unfilled.
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (levelled.withColumn("common", common)
            .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "start_weight", "end_weight", "target"))


def _position(share):
    """Training time in [0, 1] at which a source has given this share of its target."""
    a, b = F.col("start_weight"), F.col("end_weight")
    given = share * (a + b)
    return given / (a + F.sqrt(a * a + (b - a) * given))


def plan_mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
             schedules: Sequence[tuple[float, float]] = SCHEDULES, epochs: float = EPOCHS,
             max_repeats: float = MAX_REPEATS, carried: Sequence[str] = ("*",)) -> DataFrame:
    """How much of each document the mix takes, and where in training.

    Returns one row per document: ``doc`` (the ``carried`` input columns, as a struct),
    ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words
    taken, repeats counted) and ``passes``, an array of (``position``,
    ``words``), one for each time the document is used.

    A source's documents stand in a fixed pseudo-random order derived from
    ``key``, so reruns agree. The mix walks along this order, starting again at
    its end, until the target is reached: the words taken from a source equal
    its target to the word, as only the last document is used in part. A null
    or empty text has size 0 and is never taken; a null source is a source of
    its own; repeated rows count as separate documents.
    """
    sized = docs.select(F.struct(*carried).alias("doc"), F.col(source).alias("source"),
                        count_words(text).alias("size"), F.xxhash64(key).alias("draw"))
    sized = sized.withColumn("part", F.pmod("draw", F.lit(STREAM_PARTS)))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")),
                             schedules, epochs, max_repeats)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("of_source"), F.col("part").alias("of_part"),
                          F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    starts = (starts.join(targets, starts.of_source.eqNullSafe(targets.source)).drop("source"))
    inside = (Window.partitionBy("source", "part").orderBy("draw", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
              .withColumn("start", F.col("part_start") + F.col("before")))
    # Pass p finds the document at start + p * source_size of the source's endless stream.
    goal = F.round("target").cast("long")
    offset = lambda p: F.col("start") + p * F.col("source_size")
    words = lambda p: F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), goal - offset(p)))
    last = int(-(-max_repeats // 1)) - 1
    passes = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(last)),
                    lambda p: F.struct(_position(offset(p) / F.greatest(F.col("target"), F.lit(1.0))).alias("position"),
                                       words(p).alias("words"))),
        lambda x: x["words"] > 0)
    return (placed.withColumn("passes", passes)
            .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda a, x: a + x["words"]))
            .select("doc", "source", "size", "source_size", "target", "taken", "passes"))


def mix_sources(docs: DataFrame, text: str = "text", key: str = "doc_id", position: str | None = None,
                **options) -> DataFrame:
    """The training corpus: the documents in training order, repeated as often as the mix uses them.

    Columns are those of ``docs`` and, if ``position`` names one, the training
    position: files do not keep the order of rows, but sorting by position and
    ``key`` restores it. Documents are kept whole: the one that a source's
    target cuts is used if at least half of it was wanted. Options are those of
    :func:`plan_mix`.
    """
    used = plan_mix(docs, text, key=key, **options).select("doc", "size", F.explode("passes").alias("pass"))
    ordered = used.where(F.col("pass.words") * 2 >= F.col("size")).orderBy("pass.position", f"doc.{key}")
    return ordered.select("doc.*", *([F.col("pass.position").alias(position)] if position else []))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from each document, in the order of their first use."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return (plan_mix(docs, carried=["doc_id"])
            .select("doc.doc_id", "size", "source_size", "target", "taken",
                    F.try_element_at("passes", F.lit(1))["position"].alias("first_position"))
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id"))
