"""How likely a text is: a hashed maximum-entropy model of words.

The softmax over words is factored by class: first the class of the next word,
then the word within its class. Words belong to the class of their ending;
endings are put into one class if they stand between similar neighbours. The
weights of a class are sums over hashed features of the words before: the last
two together, the ending of the last one, and the endings of the two before it,
which skip the words between. Within a class, words are as likely as they are frequent.

Each task improves its own copy of the weights by gradient steps over its texts;
Spark adds the copies up, each row weighted by how often it was used, and the next
round starts from their average. Word counts cover all texts and stay in Spark:
only the most frequent words are sent to the tasks.

Words are known by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import stored
from casewise.sources.tables import read_table

CLASSES = 32
ENDINGS = 2048  # hashed; the last one is the end of a text
NEIGHBOURS = 32
FEATURE_ROWS = 1 << 15
ROUNDS = 2
STEP_TOKENS = 256
LEARNING_RATE, RATE_POWER = 1.0, 0.65
FREQUENT_WORDS = 1 << 17
TEXTS_AT_ONCE = 64
BYTES_AT_ONCE = 1 << 21

# An odd multiplier has an inverse, so the hash of a word can be cut out of running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xBF58476D1CE4E5B9)
END_OF_TEXT = np.uint64(0)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, remembered in steps of doubled length."""
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        both = []
        for base in (BASE, INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        _powers[size] = both[0], both[1]
    return _powers[size]


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and first byte's position of each word; only A-Z are lower-cased, only ASCII spaces part words."""
    data = data.lower()
    found, start = [], 0
    while start < len(data):
        stop = min(len(data), start + BYTES_AT_ONCE)
        while stop < len(data) and not IS_SPACE[data[stop]]:  # a word is never cut
            stop += 1
        signs = np.frombuffer(b"  " + data[start:stop] + b" ", np.uint8)
        space = IS_SPACE[signs]
        first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        last = np.flatnonzero(~space[:-1] & space[1:])
        power, inverse = _powers_up_to(len(signs))
        sums = np.cumsum((signs.astype(np.uint64) + np.uint64(1)) * power[:len(signs)])
        words = (sums[last] - sums[first - 1]) * inverse[first]
        words = (words ^ (words >> np.uint64(29))) * MIX
        words ^= words >> np.uint64(32)
        three = signs[last].astype(np.uint64) << 16 | signs[last - 1].astype(np.uint64) << 8 | signs[last - 2]
        endings = (three * MIX >> np.uint64(40)) % np.uint64(ENDINGS - 1)
        found.append((np.maximum(words, np.uint64(1)), endings.astype(np.int64), first - 2 + start))
        start = stop
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int))


def token_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token of some texts, each closed by an end of text; and the tokens of each text."""
    raw = [(t or "").encode() for t in texts]
    words, endings, at = hash_words(b" ".join(raw))
    stops = np.cumsum([len(r) + 1 for r in raw])
    upto = np.searchsorted(at, stops)
    counts = np.diff(upto, prepend=0) + 1
    places = np.arange(len(words)) + np.repeat(np.arange(len(raw)), counts - 1)
    tokens = np.full(len(words) + len(raw), END_OF_TEXT)
    kinds = np.full(len(tokens), ENDINGS - 1)
    tokens[places], kinds[places] = words, endings
    return tokens, kinds, counts


def features(tokens: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each token, by what stands one to three tokens before it.

    Before the first token of a text there are only ends of texts.
    """
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)

    def before(values: np.ndarray, steps: int, outside: int) -> np.ndarray:
        moved = np.full(len(values), outside, values.dtype)
        moved[steps:] = values[:-steps]
        moved[place < steps] = outside
        return moved.astype(np.uint64)

    last_two = before(tokens, 1, 0) * MIX + before(tokens, 2, 0)
    rows = []
    for salt, value in enumerate([last_two, *[before(kinds, steps, ENDINGS - 1) for steps in (1, 2, 3)]], start=1):
        mixed = (value + np.uint64(salt)) * np.uint64(BASE) ^ np.uint64(salt)
        rows.append(((mixed * MIX >> np.uint64(33)) % np.uint64(FEATURE_ROWS - 1) + np.uint64(1)).astype(np.int64))
    return np.stack(rows, 1)


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probability of each class (columns) after each token's features (rows); row 0 of the weights always counts."""
    sums = weights[rows[:, 0]] + weights[0]
    for column in rows.T[1:]:
        sums += weights[column]
    sums -= sums.max(1, keepdims=True)
    np.exp(sums, out=sums)
    sums /= sums.sum(1, keepdims=True)
    return sums


def gradient_step(weights: np.ndarray, visits: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """Move the weights of the features in ``rows`` towards the observed ``classes``.

    Rows used often move less. If a feature occurs more than once in a step, its last
    place speaks for all: steps are short, and adding up took three times as long.
    """
    errors = class_chances(weights, rows)
    errors[np.arange(len(rows)), classes] -= 1
    visits[0] += 1
    weights[0] -= 4 * LEARNING_RATE * errors.mean(0) / visits[0] ** (RATE_POWER - 0.5)
    for column in rows.T:
        visits[column] += 1
        weights[column] -= errors * (LEARNING_RATE / visits[column] ** RATE_POWER)[:, None]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            some = batch.slice(at, TEXTS_AT_ONCE)
            yield some, some.column(0).to_pylist()


def count_words(texts: DataFrame) -> DataFrame:
    """Counts over all texts: ``kind`` 0 with each word's ``key`` and ``ending``, ``kind`` 1 with neighbours of endings."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beside = np.zeros(ENDINGS * NEIGHBOURS * 2, np.int64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def words() -> pa.RecordBatch:
            tokens, kinds = map(np.concatenate, zip(*held))
            held.clear()
            key, first, n = np.unique(tokens, return_index=True, return_counts=True)
            return table(0, key.view(np.int64), kinds[first], n)

        def table(kind: int, key: np.ndarray, ending: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(ending.astype(np.int32)), pa.array(n)],
                ["kind", "key", "ending", "n"])

        for _, some in _texts(batches):
            tokens, kinds, _ = token_stream(some)
            near = kinds % NEIGHBOURS
            codes = kinds * (2 * NEIGHBOURS)
            beside += np.bincount(codes[1:] + near[:-1], minlength=len(beside))
            beside += np.bincount(codes[:-1] + NEIGHBOURS + near[1:], minlength=len(beside))
            held.append((tokens, kinds))
            if sum(len(t) for t, _ in held) > 4_000_000:
                yield words()
        if held:
            yield words()
        met = np.flatnonzero(beside)
        yield table(1, met, np.zeros(len(met), int), beside[met])

    found = texts.mapInArrow(counted, "kind int, key long, ending int, n long")
    return found.groupBy("kind", "key").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def ending_classes(beside: np.ndarray) -> np.ndarray:
    """Class of each ending, by the neighbours it has (k-means); the end of a text has a class of its own."""
    weight = beside.sum(1)
    shape = np.sqrt(beside / np.maximum(weight, 1)[:, None])
    centres = shape[np.argsort(-weight[:-1], kind="stable")[:CLASSES - 1]].copy()
    for _ in range(15):
        nearest = (shape @ centres.T * 2 - np.square(centres).sum(1)).argmax(1)
        for c in range(len(centres)):
            mine = (nearest == c) & (weight > 0)
            if mine.any():
                centres[c] = np.average(shape[mine], axis=0, weights=weight[mine])
    nearest[-1] = CLASSES - 1
    return nearest


@dataclass
class WordModel:
    """What scoring needs besides the counts of rarer words."""
    words: int  # tokens learned from
    distinct: int
    frequent: np.ndarray  # hashes of frequent words, in order
    frequent_n: np.ndarray
    class_of: np.ndarray  # of each ending
    class_size: np.ndarray  # log10 of each class's size, with half a word for every distinct one and for an unknown one
    weights: np.ndarray


def _improved(texts: DataFrame, weights: np.ndarray, visits: np.ndarray,
              class_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One round of gradient steps over ``texts``: the weights and visits averaged over the tasks that took them."""
    sent = texts.sparkSession.sparkContext.broadcast((weights, visits, class_of))

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, before, classes = sent.value
        mine, seen = start.copy(), before.copy()
        for _, some in _texts(batches):
            tokens, kinds, counts = token_stream(some)
            rows = features(tokens, kinds, counts)
            for at in range(0, len(tokens), STEP_TOKENS):
                gradient_step(mine, seen, rows[at:at + STEP_TOKENS], classes[kinds[at:at + STEP_TOKENS]])
        used = seen - before
        if used.any():
            sums = np.column_stack((mine * used[:, None], used, seen * (used > 0), used > 0)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    read = lambda row: np.frombuffer(row.sums, np.float32)
    parts = texts.mapInArrow(trained, "sums binary").rdd.map(read)
    sums = parts.treeAggregate(np.zeros(1, np.float32), np.add, np.add, depth=3)
    if len(sums) == 1:
        return weights, visits
    sums = sums.reshape(FEATURE_ROWS, -1)
    used, seen, tasks = sums[:, -3:].T
    return (np.where(used[:, None] > 0, sums[:, :-3] / np.maximum(used, 1)[:, None], weights),
            np.where(used > 0, seen / np.maximum(tasks, 1), visits))


def train_word_model(docs: DataFrame, text: str = "text") -> tuple[WordModel, DataFrame]:
    """Learn from every text of ``docs``; returns the model and the count ``n`` of each ``word`` (by hash)."""
    texts = docs.select(F.col(text).alias("text"))
    counts = stored(count_words(texts), "word-counts")
    words = counts.where("kind = 0").select(F.col("key").alias("word"), "ending", "n")
    beside = np.zeros(ENDINGS * NEIGHBOURS * 2)
    for r in counts.where("kind = 1").collect():
        beside[r.key] = r.n
    class_of = ending_classes(beside.reshape(ENDINGS, -1))
    sizes = np.zeros((2, CLASSES))
    for r in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        sizes[:, class_of[r.ending]] += r.n, r.distinct
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "n").toPandas()
    keys = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    weights, visits = np.zeros((FEATURE_ROWS, CLASSES), np.float32), np.zeros(FEATURE_ROWS, np.float32)
    for part in range(ROUNDS):
        share = F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part
        weights, visits = _improved(texts.where(share), weights, visits, class_of)
    model = WordModel(int(sizes[0].sum()), int(sizes[1].sum()), keys[order], frequent["n"].to_numpy(np.int64)[order],
                      class_of, np.log10(sizes[0] + 0.5 * (sizes[1] + 1)), weights)
    return model, words.select("word", "n")


def score_texts(docs: DataFrame, model: WordModel, counts: DataFrame, text: str = "text",
                key: str = "doc_id") -> DataFrame:
    """Log10 probability of every text under the model, and under the word counts alone.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (those the model has learned
    from), ``base_score`` and ``score``. A null text counts as empty. Repeated rows stay; other
    columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        log_n = np.log10(m.frequent_n + 0.5)
        for batch, some in _texts(batches):
            tokens, kinds, lengths = token_stream(some)
            rows, classes = features(tokens, kinds, lengths), m.class_of[kinds]
            chance = np.empty(len(tokens))
            for at in range(0, len(tokens), STEP_TOKENS):
                part = slice(at, at + STEP_TOKENS)
                chances = class_chances(m.weights, rows[part])
                chance[part] = np.log10(chances[np.arange(len(chances)), classes[part]] + 1e-30)
            starts = np.cumsum(lengths) - lengths
            at = np.minimum(np.searchsorted(m.frequent, tokens), max(0, len(m.frequent) - 1))
            known = m.frequent[at] == tokens if len(m.frequent) else np.zeros(len(tokens), bool)
            of_text = np.repeat(np.arange(len(some)), lengths)[~known]
            order = np.lexsort((tokens[~known], of_text))
            rare, of_text = tokens[~known][order], of_text[order]
            fresh = np.flatnonzero(np.append(True, (np.diff(rare) != 0) | (np.diff(of_text) != 0))) if len(rare) else np.empty(0, int)
            times = np.diff(np.append(fresh, len(rare)))
            bounds = np.searchsorted(of_text[fresh], np.arange(len(some) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(lengths), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(np.where(known, log_n[at] if len(log_n) else 0.0, 0.0), starts)),
                 pa.array(np.add.reduceat(chance - m.class_size[classes], starts)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                     [pa.array(rare[fresh].view(np.int64)), pa.array(times)], ["word", "times"]))],
                ["key", "n_tokens", "n_known", "logs", "within", "rare"])

    schema = "key long, n_tokens long, n_known long, logs double, within double, rare array<struct<word:long,times:long>>"
    texts = docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("key"))
    found = stored(texts.mapInArrow(scored, schema), "text-scores")
    found = found.withColumn("row", F.monotonically_increasing_id())
    rest = (found.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
                 F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    whole = float(np.log10(model.words + 0.5 * (model.distinct + 1)))
    return found.join(rest, "row", "left").select(
        F.col("key").alias(key), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * whole).alias("base_score"), (logs + F.col("within")).alias("score"))


def left_out(key: str) -> Column:
    """True for the fifth of documents that the model does not learn from, chosen by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def run_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model that has read four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model, counts = train_word_model(docs.where(~left_out("doc_id")))
    scores = score_texts(docs, model, counts)
    return scores.select("doc_id", left_out("doc_id").alias("held_out"), "n_tokens", "n_known", F.lit(model.words).cast("long").alias("train_tokens"),
                         "base_score", "score")
