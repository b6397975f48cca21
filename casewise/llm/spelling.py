"""Spelling variants: words that differ by one sign, led back to their most usual spelling.

Near words are found through an index of grams of variable length. A dictionary
holds the grams that start at many places; elsewhere a gram grows, sign by sign,
until it is rare, so every word is written as one gram for each of its places.
One changed sign touches only the grams over it. The largest number it can touch
is the word's bound: near words share one of their rarest grams, one more than
that bound. Only words that meet in those lists and have nearly the same letters
are compared sign by sign.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.text import whole_text
from casewise.session import materialize, stored

# A run of Latin letters, accented ones included.
LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_GRAM, LONGEST_GRAM = 2, 7
# A gram is frequent if it starts at this many places, or at this share of all.
FREQUENT, FREQUENT_SHARE = 50, 1e-5
START, END = "\x02", "\x03"


def lower_ascii(c: Column) -> Column:
    """Lower-case only A-Z."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(F.translate(c, capitals, capitals.lower()))


def text_words(docs: DataFrame, least_length: int = 1, text: str = "text") -> DataFrame:
    """Each run of Latin letters of every text as a row: ``word``, A-Z in lower case, beside the other columns.

    Runs of fewer than ``least_length`` letters are left out; a null text has none.
    """
    runs = F.regexp_extract_all(whole_text(text), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")]
    return docs.select(*rest, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams that start at many places of all words, with the number of places.

    Each place gives one gram of full length; shorter ones add up the places of those
    they begin. Since a gram needs a fixed share of all places, there are at most 100,000
    of each length, however many words there are.
    """
    padded = F.concat(F.lit(START), "word", F.lit(END))
    starts = F.sequence(F.lit(1), F.char_length("word") + 1)
    full = (words.select(padded.alias("padded"), F.explode(starts).alias("at"))
            .groupBy(F.substring("padded", F.col("at"), F.lit(longest)).alias("gram")).agg(F.count("*").alias("places")))
    full = stored(full, "full-grams")
    total = full.agg(F.sum("places")).first()[0] or 0
    lengths = F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.char_length("gram")))
    grams = (full.select("gram", "places", lengths.alias("length"))
             .groupBy(F.left("gram", F.col("length")).alias("gram")).agg(F.sum("places").alias("places")))
    return {r.gram: r.places for r in grams.where(F.col("places") >= max(FREQUENT, FREQUENT_SHARE * total)).collect()}


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int | None]]:
    """The grams by which near words are sure to find each other, each with its place (none if it repeats).

    A repeated gram is numbered, so that each occurrence counts.
    """
    padded = START + word + END
    size, touched, grams = len(padded), [0] * (len(padded) + 1), []
    for at in range(size - 1):
        end = at + SHORTEST_GRAM
        while end < size and end - at < longest and padded[at:end] in frequent:
            end += 1
        grams.append(padded[at:end])
        touched[at] += 1
        touched[end] -= 1
    bound = over = 0
    for change in touched[:size - 1]:  # no change reaches the end mark
        over += change
        bound = max(bound, over)
    times, seen, keyed = Counter(grams), Counter(), []
    for at, gram in enumerate(grams):
        key = gram if not seen[gram] else f"{gram}{END}{seen[gram]}"
        seen[gram] += 1
        keyed.append((frequent.get(gram, 0), zlib.crc32(key.encode()), key, at if times[gram] == 1 else None))
    return [(key, at) for _, _, key, at in sorted(keyed, key=lambda k: k[:3])[:bound + 1]]


def letter_set(word: str) -> int:
    """The signs of a word as a set of bits, in any order and number. One changed sign changes two bits at most."""
    bits = 0
    for sign in set(word):
        bits |= 1 << ord(sign) % 31
    return bits


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """Pairs of distinct ``word`` values (``a`` < ``b``) that differ by one inserted, deleted or replaced sign."""
    if least_length < SHORTEST_GRAM:
        raise ValueError(f"words need at least {SHORTEST_GRAM} letters")
    longest = min(LONGEST_GRAM, least_length)  # so that no change touches all grams of a word
    sent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(gram, at, letters, word) for word in batch.column(0).to_pylist() for letters in [letter_set(word)]
                    for gram, at in rarest_grams(word, sent.value, longest)]
            grams, places, sets, found = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams, pa.string()), pa.array(places, pa.int32()), pa.array(sets, pa.int32()),
                 pa.array(found, pa.string())], ["gram", "place", "letters", "word"])

    lists = stored(words.select("word").mapInArrow(listed, "gram string, place int, letters int, word string"), "gram-lists")
    a, b = lists.alias("a"), lists.alias("b")
    # Comparing two words takes far longer than comparing their letters, which tells most of them apart.
    close = ((F.col("a.gram") == F.col("b.gram")) & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
             & (F.col("a.word") < F.col("b.word"))
             & F.coalesce(F.abs(F.col("a.place") - F.col("b.place")) <= 1, F.lit(True))
             & (F.abs(F.char_length("a.word") - F.char_length("b.word")) <= 1)
             & (F.levenshtein("a.word", "b.word", 1) == 1))
    return a.join(b, close).select(F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` as far as it leads: ``word``, ``root``. Each round doubles the steps."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(further, "root", "left"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings of words.

    ``words`` has one row for each occurrence, in a column ``word``; other columns are ignored.
    Nulls, words of fewer than ``least_length`` signs and those that occur fewer than
    ``least_count`` times are left out. A word's ``form`` is the most frequent word near it
    (ties: the first in code-point order) if that is at least ``ratio`` times as frequent, else
    null; ``root`` is where the forms lead in the end, or the word itself. Returns one row for
    each word: ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near words) and
    ``form_n`` (occurrences of the form).
    """
    counts = (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= least_count))
    counts = stored(counts, "word-counts")
    pairs = near_words(counts, least_length)
    both = stored(pairs, "near-words").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                                              .alias("p")).select(F.col("p.a").alias("word"), F.col("p.b").alias("near"))
    near = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    usual = F.col("best.near_n") >= ratio * F.col("n")
    found = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n")), "word-forms")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
