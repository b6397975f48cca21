"""Near-duplicate documents by SimHash fingerprints, looked up through Golay codes.

A fingerprint has 64 bits; documents link if theirs differ in few of them. To
find all such pairs without comparing everything, a fingerprint is cut into
three segments. If at most three bits differ, one of these holds:

* two segments are equal;
* one segment is equal and another differs in a single bit;
* each of the three differs in a single bit.

Equal segments are looked up as they are. For single-bit differences the
binary Golay code of length 23 gives short keys: each word of 23 bits lies
within three bits of exactly one code word. Of two words that differ in one
bit, one has even and the other odd parity; the nearest code word of one is
always among the (at most six) code words within four bits of the other.
Candidates that meet under a key are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.grouping import connected_groups, spread_join
from casewise.llm.storage import stored
from casewise.session import materialize
from casewise.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, width
GOLAY_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: bit i is set if it is set in over half of its shingles' hashes.

    Shingles are runs of words in lower case (A to Z only), joined by spaces and
    counted as often as they occur. A text with fewer words has one shingle, all
    its words; a null or blank text has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate(([0], ends[:len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(first[part].tolist(), last[part].tolist())],
                          np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view(np.uint64)[0])


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of each byte at its three places, and the error patterns by remainder.

    A row of patterns starts with the one of least weight. Where that weighs
    three, the five of weight four follow; otherwise the rest is -1.
    """
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    by_byte = np.array([[remainder((b << 8 * place) & 0x7FFFFF) for b in range(256)] for place in range(3)])
    patterns = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            row = by_byte[0][pattern & 255] ^ by_byte[1][pattern >> 8 & 255] ^ by_byte[2][pattern >> 16]
            patterns[row, filled[row]] = pattern
            filled[row] += 1
    return by_byte, patterns


def _code_words(segment: np.ndarray, several: np.ndarray) -> np.ndarray:
    """Numbers of nearby code words, a row of six each (-1 for none).

    Rows of ``several`` get all within four bits, the others only the nearest.
    The upper twelve bits of a code word number it.
    """
    by_byte, patterns = _golay_tables()
    row = by_byte[0][segment & 255] ^ by_byte[1][segment >> 8 & 255] ^ by_byte[2][segment >> 16]
    errors = patterns[row]
    found = np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)
    found[~several, 1:] = -1
    return found


def lookup_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints meet all others at up to three bits: (index of the fingerprint, key)."""
    prints = fingerprints.astype(np.uint64)
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    odd = [(np.bitwise_count(p) & 1).astype(bool) for p in parts]
    everyone = np.arange(len(prints))
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def emit(kind: int, *columns: tuple[np.ndarray, int]) -> None:
        """Keys from columns of (values, width in bits); values of six per row are combined with each other."""
        rows, key = everyone, np.full(len(everyone), kind, np.int64)
        for values, width in columns:
            if values.ndim == 1:
                key = key << width | values[rows]
            else:
                options = values[rows]
                at, option = np.nonzero(options >= 0)
                rows, key = rows[at], key[at] << width | options[at, option]
        found.append((rows, key))

    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        emit(1 + kind, (parts[i], 22), (parts[j], 22))
    near = [_code_words(p, o) for p, o in zip(parts, odd)]
    for kind, (i, j) in enumerate((i, j) for i in range(3) for j in range(3) if i != j):
        emit(4 + kind, (parts[i], 22), (near[j], 12))
    # All three differ, so all parities do. Of two opposite patterns of parity one
    # looks up one segment widely, the other the remaining two.
    pattern = odd[0] * 4 + odd[1] * 2 + odd[2] * 1
    wide = np.array([0b110, 0b001, 0b010, 0b011, 0b100, 0b101, 0b110, 0b001])[pattern]
    columns = [(_code_words(parts[i], (wide >> 2 - i & 1).astype(bool)), 12) for i in range(3)]
    emit(10, (np.minimum(pattern, 7 - pattern), 2), *columns)
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints (longs in ``print``) at up to ``max_bits`` (at most 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 8192):
                some = values[at:at + 8192]
                rows, keys = lookup_keys(some.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[rows])], ["key", "print"])

    keys = prints.select("print").mapInArrow(keyed, "key long, print long")
    left, right = keys.withColumnRenamed("print", "a"), keys.withColumnRenamed("print", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, "key").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, text: str = "text", key: str = "doc_id",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of near-duplicates of each document.

    Returns ``key``, ``print`` (the fingerprint as a signed long) and ``group``,
    the smallest key reachable over links of at most ``max_bits`` differing
    bits, the document's own included. Null and blank texts share fingerprint 0
    and link like any other. Rows that share a key stay separate rows with their
    own fingerprints. A null key never names a group, unless all its keys are null.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    printed = materialize(docs.select(F.col(key).alias("key"), fingerprint(F.col(text).cast("string")).alias("print")))
    classes = materialize(printed.groupBy("print").agg(F.min("key").alias("first")))
    groups = connected_groups(similar_fingerprints(classes, max_bits))
    # Fingerprints group around their smallest value; the group's name is its smallest key.
    member = classes.join(groups, F.col("print") == F.col("item"), "left").select(
        "print", "first", F.coalesce("group", "print").alias("root"))
    names = member.groupBy("root").agg(F.min("first").alias("group")).withColumnRenamed("root", "of_root")
    named = member.join(names, F.col("root") == F.col("of_root")).select("print", "group")
    return spread_join(printed, named, "print", "key")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, that with the smallest key; columns stay as they are."""
    groups = simhash_groups(docs, text, key, shingle_words, max_bits)
    extra = groups.where(~F.col("key").eqNullSafe(F.col("group"))).select(F.col("key").alias("dropped_key"))
    return docs.join(stored(extra, "near-duplicates"), F.col(key) == F.col("dropped_key"), "left_anti")


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("group").alias("component_id"))
