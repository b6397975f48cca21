"""Graded quality of documents, by ordinal regression on hashed text.

Grades are ordered: 0 is toxic, 1 poor, 2 good. One set of weights on hashed
words gives each document a score; two ordered thresholds turn it into the
probability of each grade. Documents are selected by the probability of the
highest grade.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.samples import drawn_keys, held_out, labelled_sample
from casewise.session import stored
from casewise.sources.tables import read_table

# Documents of each grade that the model may learn from.
SAMPLE_DOCUMENTS = 2500
SLOTS = 1 << 18
ROUNDS = 300
# A feature gets a weight only if its share in some grade stands out from the whole sample
# by this many standard errors; otherwise the many rare words of long texts would add up to noise.
LEAST_DEVIATION = 5.0
LEAST_GOOD = 0.5
REMEMBERED_WORDS = 500_000

_CAPITALS, _SMALL, _DIGITS = re.compile(rb"[A-Z]+"), re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[0-9]+")


def grade(quality: str, toxic: str) -> Column:
    """Grade from the two ratings (0 or 1 each); null if either is missing."""
    return F.when(F.col(toxic) == 1, F.when(F.col(quality).isNotNull(), 0)).when(
        F.col(toxic) == 0, F.when(F.col(quality) == 1, 2).when(F.col(quality) == 0, 1))


def _slot(feature: bytes) -> int:
    return zlib.crc32(feature) % SLOTS


def _word_slots(word: bytes) -> tuple[int, int]:
    """Slots of a word without case or outer signs, and of its shape: which kinds of characters follow each other."""
    shape = _DIGITS.sub(b"0", _SMALL.sub(b"a", _CAPITALS.sub(b"A", word)))
    return _slot(b"w" + word.lower().strip(b"\"'().,;:!?#*&%$|")), _slot(b"s" + shape)


def features(text: str | None, known: dict[bytes, tuple[int, int]]) -> np.ndarray:
    """Distinct feature slots of a whole text: words, shapes, and how much its words repeat."""
    words = (text or "").encode("utf-8", "replace").split()
    distinct = set(words)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    slots = set()
    for word in distinct:
        found = known.get(word)
        if found is None:
            found = known[word] = _word_slots(word)
        slots.update(found)
    variety = int(8 * len(distinct) / max(1, len(words)))
    slots.add(_slot(b"v%d:%d" % (variety, len(words).bit_length())))
    return np.fromiter(slots, np.int64, len(slots))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class GradeModel:
    """Shared weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest, a column per threshold."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _telling(slots: np.ndarray, grades: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Which slots occur clearly more or less often in some grade than overall."""
    share = np.bincount(slots, minlength=SLOTS) / documents.sum()
    telling = np.zeros(SLOTS, bool)
    for g in np.flatnonzero(documents):
        own = np.bincount(slots[grades == g], minlength=SLOTS) / documents[g]
        telling |= np.abs(own - share) > LEAST_DEVIATION * np.sqrt((share * (1 - share) + 1e-4) / documents[g])
    return telling


def fit_grades(texts: list[str], grades: list[int], rounds: int = ROUNDS, decay: float = 1e-4) -> GradeModel:
    """Fit a cumulative-link model by gradient steps (Adam) on all given texts."""
    known: dict[bytes, tuple[int, int]] = {}
    rows = [features(t, known) for t in texts]
    slots, starts = np.concatenate(rows), np.cumsum([0] + [len(r) for r in rows[:-1]])
    lengths = np.array([len(r) for r in rows])
    y = np.array(grades)
    top = int(y.max())
    unused = ~_telling(slots, np.repeat(y, lengths), np.bincount(y, minlength=top + 1))
    each = 1 / np.bincount(y, minlength=top + 1).clip(1)[y]  # every grade weighs the same
    each /= each.sum()
    # Thresholds: the first is free, the gaps to the next ones are exponentials, so they stay in order.
    values = np.zeros(SLOTS + top)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        gaps = np.exp(values[SLOTS + 1:])
        thresholds = np.cumsum(np.concatenate((values[SLOTS:SLOTS + 1], gaps)))
        scores = np.add.reduceat(values[slots], starts)
        reach = np.hstack([np.ones((len(y), 1)), _sigmoid(scores[:, None] - thresholds), np.zeros((len(y), 1))])
        slope = reach * (1 - reach)
        at = np.arange(len(y))
        chance = (reach[at, y] - reach[at, y + 1]).clip(1e-9)
        d_score = -each * (slope[at, y] - slope[at, y + 1]) / chance
        d_thresholds = np.array([(each / chance * ((y == k) * slope[:, k] - (y == k - 1) * slope[:, k])).sum()
                                 for k in range(1, top + 1)])
        later = d_thresholds[::-1].cumsum()[::-1]
        gradient = np.concatenate((np.bincount(slots, np.repeat(d_score, lengths), SLOTS) + decay * values[:SLOTS],
                                   later[:1], later[1:] * gaps))
        gradient[:SLOTS][unused] = 0
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        values -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    thresholds = np.cumsum(np.concatenate((values[SLOTS:SLOTS + 1], np.exp(values[SLOTS + 1:]))))
    return GradeModel(values[:SLOTS].astype(np.float32), thresholds)


def train_grades(rated: DataFrame, text: str = "text", grade_column: str = "grade",
                 sample: int = SAMPLE_DOCUMENTS, key: str = "doc_id") -> GradeModel | None:
    """Fit on a bounded sample of rated documents; None unless at least two grades occur."""
    pairs = labelled_sample(rated, grade_column, text, sample, key)
    if len({g for g, _ in pairs}) < 2:
        return None
    return fit_grades([t for _, t in pairs], [int(g) for g, _ in pairs])


def grade_documents(docs: DataFrame, model: GradeModel | None, text: str = "text") -> DataFrame:
    """Expected grade of each whole text and its chance of the highest one.

    Returns ``doc`` (all input columns, as a struct), ``expected_grade`` and
    ``p_good``. Null texts count as empty. Without a model both are null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[bytes, tuple[int, int]] = {}

    @F.pandas_udf("expected double, good double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        if sent.value is None:
            return pd.DataFrame({"expected": [None] * len(texts), "good": [None] * len(texts)}, dtype=float)
        scores = np.array([sent.value.weights[features(t, known)].sum(dtype=float) for t in texts])
        reach = sent.value.reach(scores)
        return pd.DataFrame({"expected": reach.sum(axis=1), "good": reach[:, -1]})

    return (docs.select(F.struct("*").alias("doc"), graded(F.col(text)).alias("g"))
            .select("doc", F.col("g.expected").alias("expected_grade"), F.col("g.good").alias("p_good")))


def run_quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether to keep it; learned from rated documents not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratings = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("rated_id"), grade("quality", "toxic").alias("grade"))
    ratings = ratings.where(F.col("grade").isNotNull() & ~held_out("rated_id"))
    # Only the texts of the few drawn documents are read, where they lie.
    drawn = ratings.join(drawn_keys(ratings, "grade", SAMPLE_DOCUMENTS, "rated_id"), "rated_id", "left_semi")
    rated = stored(docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("rated_id")), "rated-sample")
    found = grade_documents(docs, train_grades(rated))
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "expected_grade", "p_good",
                        (F.col("p_good") >= LEAST_GOOD).alias("kept"))
