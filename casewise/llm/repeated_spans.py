"""Removing long passages that occur more than once in a corpus.

A window of 35 words counts as repeated if the same words also start anywhere
else. Comparing all windows would move far more data than the corpus holds, so
the corpus is treated as a De Bruijn graph with runs of 12 words as its edges,
of which only some are stored: of the 24 edges inside a window, the one with the
smallest hash. Equal windows always choose the same edge.

Neighbouring windows mostly choose the same edge and form one path. Where all
paths through a repeated edge are equal, the graph does not branch there, and
the whole path is repeated: one stored row settles up to 24 windows. Only where
paths differ are their windows compared one by one, at the places in the source
texts that the paths name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import materialize
from casewise.sources.tables import read_table

WINDOW_WORDS = 35
EDGE_WORDS = 12
# Texts are hashed together until they hold this many words.
GROUPED_WORDS = 100_000

# Odd multipliers of two rolling hashes modulo 2**64, and their inverses.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_INVERSES = tuple(pow(b, -1, 2**64) for b in _BASES)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(27)


class RangeHashes:
    """Hashes of any ranges of a text's words, each in constant time."""

    def __init__(self, words: list[bytes], which: int = 0):
        own = np.array([xxhash.xxh64_intdigest(w, which) for w in words], np.uint64)
        powers = lambda base: np.cumprod(np.full(len(own), base, np.uint64))
        self.powers = powers(_BASES[which])
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(own * powers(_INVERSES[which]))))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.powers[end - 1])


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbours the place of the smallest, the leftmost of equals.

    Values are compared by their upper 32 bits; the lower ones carry the place.
    """
    least = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < width:
        least = np.minimum(least[:len(values) - width + 1], least[width - step:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def grouped_words(texts: pa.Array) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Words of neighbouring texts together: place of the first text, all words, number of words of each text.

    Many short texts are hashed at once; a text is never divided.
    """
    at, words, lengths = 0, [], []
    for i, text in enumerate(texts):
        own = split_words(text.as_py())
        words += own
        lengths.append(len(own))
        if len(words) >= GROUPED_WORDS:
            yield at, words, np.array(lengths)
            at, words, lengths = i + 1, [], []
    if lengths:
        yield at, words, np.array(lengths)


def paths(words: list[bytes], lengths: np.ndarray, window: int = WINDOW_WORDS,
          edge: int = EDGE_WORDS) -> tuple[np.ndarray, ...]:
    """Paths of texts that follow each other in ``words``.

    Returns the place of each path's text, its first window in that text, its
    number of windows, the hash of its edge and the hash of all its words.
    """
    if len(words) < window:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    hashes = RangeHashes(words)
    starts = np.arange(len(words) - edge + 1)
    edges = hashes.of(starts, starts + edge)
    chosen = least_places(edges, window - edge + 1)
    text = np.repeat(np.arange(len(lengths)), lengths)
    inside = text[:len(chosen)] == text[window - 1:]  # windows that do not reach into the next text
    joined = inside[1:] & inside[:-1] & (chosen[1:] == chosen[:-1])
    first = np.flatnonzero(inside & ~np.append(False, joined))
    count = np.flatnonzero(inside & ~np.append(joined, False)) - first + 1
    whole = hashes.of(first, first + count + window - 1)
    # The edge's place in the path counts, so that equal paths settle the same windows.
    whole = _mixed(whole + (chosen[first] - first).astype(np.uint64))
    return text[first], first - (np.cumsum(lengths) - lengths)[text[first]], count, edges[chosen[first]], whole


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_paths(docs: DataFrame, window: int, edge: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words, lengths in grouped_words(batch.column(1)):
                text, first, count, edges, whole = paths(words, lengths, window, edge)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at + text)), pa.array(first, pa.int32()),
                     pa.array(count, pa.int32()), _signed(edges), _signed(whole)],
                    ["key", "first", "count", "edge", "path"])

    return docs.mapInArrow(found, "key long, first int, count int, edge long, path long")


def _branching_windows(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of the single windows of the listed paths of each text: (key, start, one, two)."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words, lengths in grouped_words(batch.column(1)):
                listed = batch.column(2).slice(at, len(lengths))
                spans = listed.flatten()
                text = np.repeat(np.arange(len(lengths)), listed.value_lengths().to_numpy())
                first, count = (spans.field(name).to_numpy() for name in ("first", "count"))
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                starts = np.repeat(first, count) + within
                text = np.repeat(text, count)
                places = starts + (np.cumsum(lengths) - lengths)[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at + text)), pa.array(starts, pa.int32()),
                     *(_signed(RangeHashes(words, i).of(places, places + window)) for i in (0, 1))],
                    ["key", "start", "one", "two"])

    return texts.mapInArrow(found, "key long, start int, one long, two long")


def _keyed_texts(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Rows that can hold repeated windows. Joins that need texts all start from here, so Spark moves each text once."""
    return docs.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("whole_text"))


def repeated_windows(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW_WORDS,
                     edge: int = EDGE_WORDS) -> DataFrame:
    """All windows whose words also start elsewhere, as runs: ``key``, ``first``, ``count``.

    ``key`` is a long and names a row. A run covers ``count`` windows that start
    at the words ``first``, ``first + 1`` and so on. Null and short texts have none.
    """
    own = _keyed_texts(docs, text, key)
    found = _find_paths(own, window, edge)
    edges = (found.groupBy("edge").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
             .where("n > 1").select(F.col("edge").alias("of_edge"), (F.col("low") != F.col("high")).alias("branches")))
    shared = materialize(found.join(edges, F.col("edge") == F.col("of_edge")).select("key", "first", "count", "branches"))
    listed = (shared.where("branches").groupBy(F.col("key").alias("of_key"))
              .agg(F.collect_list(F.struct("first", "count")).alias("spans")))
    windows = _branching_windows(
        own.join(listed, F.col("key") == F.col("of_key")).select("key", "whole_text", "spans"), window)
    often = (windows.groupBy("one", "two").count().where("count > 1")
             .select(F.col("one").alias("of_one"), F.col("two").alias("of_two")))
    single = windows.join(often, (F.col("one") == F.col("of_one")) & (F.col("two") == F.col("of_two")))
    return (shared.where("not branches").select("key", "first", "count")
            .union(single.select("key", F.col("start").alias("first"), F.lit(1).alias("count"))))


def keep_unrepeated(words: list[bytes], runs: list[dict] | None, window: int = WINDOW_WORDS) -> list[bytes]:
    """The words that no repeated window covers."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    first = np.array([r["first"] for r in runs])
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(first + np.array([r["count"] for r in runs]) + window - 1, len(words)), -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def remove_repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of its repeated windows.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces. All copies of a passage go, the first one included;
    windows are judged on the input. A null text has no words. Texts without a key
    are neither compared nor cut. Keys should be
    unique: rows that share one lose the words at each other's places too.
    """
    runs = (repeated_windows(docs, text, key, window).groupBy(F.col("key").alias("of_key"))
            .agg(F.collect_list(F.struct("first", "count")).alias("runs")))
    rows = _keyed_texts(docs, text, key).join(runs, F.col("key") == F.col("of_key"), "left").select("key", "whole_text", "runs")
    others = docs.where(F.col(text).isNull() | F.col(key).isNull()).select(
        F.col(key).alias("key"), F.col(text).alias("whole_text"))
    rows = rows.unionByName(others, allowMissingColumns=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, spans in zip(batch.column(1), batch.column(2)):
                words = split_words(value.as_py())
                left = keep_unrepeated(words, spans.as_py(), window)
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["key", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(cut, "key long, n_words long, n_removed long, kept string")


def run_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document as repeated passages, and a digest of what is left."""
    cut = remove_repeated_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
