"""Alignment of two tokenizers over the same texts.

Tokens of both vocabularies are byte intervals of one text. All intervals are
sorted by their start, and a running maximum follows their ends: a group of
tokens that belong together is complete where the next start reaches that
maximum. Inside a group, overlapping tokens of the two sides are expanded into
pairs.

No token of either vocabulary reaches over a single space between two words, so
a text is aligned in such parts, and each worker remembers those it has met.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casewise.llm.bpe import WORDS, _byte_letters
from casewise.session import stored
from casewise.sources.tables import read_table

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
REMEMBERED_PARTS = 300_000
LONGEST_REMEMBERED = 64
DOCUMENTS_AT_ONCE = 256
# White space other than one space between two words.
LOOSE_SPACE = re.compile(r"^\s|\s$| \s|[^\S ] ")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def interval_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group number of each interval, counted along the line.

    A group breaks where a start reaches the largest end before it, so intervals
    that only touch are in different groups.
    """
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks) - 1
    return groups


def overlapping_pairs(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray,
                      ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping pairs of two rows of intervals, each row in order and without overlaps."""
    first = np.searchsorted(ends_b, starts_a, "right")
    counts = np.searchsorted(starts_b, ends_a, "left") - first
    a = np.repeat(np.arange(len(starts_a)), counts)
    b = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
    return a, b


def _written(highest: int) -> np.ndarray:
    """The decimal digits of the numbers up to ``highest``, one number a row, ended by zero bytes."""
    return np.array([str(i).encode() for i in range(highest + 1)]).view(np.uint8).reshape(highest + 1, -1)


class TokenizerPair:
    """Two tokenizers and the parts of texts that they have aligned."""

    def __init__(self, first: str, second: bytes):
        spec, letters = json.loads(first)["model"], _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in spec["vocab"].items()
                 if all(c in letters for c in token)}
        merged = [spec["vocab"][left + right] for left, right in spec["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the first vocabulary do not follow its merges")
        self.first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        spelled_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            spelled_a[i] = token
        spelled_b = [bytes.fromhex(BYTE_PIECE.fullmatch(p)[1]) if self.second.is_byte(i)
                     else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        self.spelled = spelled_a, spelled_b
        self.sizes = tuple(np.array([len(t) for t in side]) for side in self.spelled)
        self.digits = _written(max(map(len, self.spelled)))
        # A piece with a space after another sign could reach over the end of a word.
        self.parted = not any("\u2581" in p.lstrip("\u2581") for p in pieces)
        self.known: dict[str, tuple] = {}

    def _parts(self, text: str) -> list[str]:
        """The text with a space before it, cut before each single space between two words."""
        if not self.parted:
            return [text]
        parts = text.split(" ")
        if LOOSE_SPACE.search(text):
            starts = [i for i, p in enumerate(parts)
                      if not i or p and not p[0].isspace() and parts[i - 1] and not parts[i - 1][-1].isspace()]
            parts = [" ".join(parts[i:j]) for i, j in zip(starts, [*starts[1:], len(parts)])]
        return parts

    def _spell(self, side: int, tokens: list[list[int]]) -> bytes:
        return b"".join(map(self.spelled[side].__getitem__, chain.from_iterable(tokens)))

    def _align(self, parts: list[str]) -> list[tuple | None]:
        """For each part: token counts, groups as text, linked id pairs; None if a side changes its bytes."""
        if not parts:
            return []
        tokens = [self.first.encode_ordinary(" " + p) for p in parts], self.second.encode(parts, num_threads=1)
        text = " ".join(["", *parts]).encode()
        if any(self._spell(side, tokens[side]) != text for side in (0, 1)):
            if len(parts) == 1:
                return [None]
            alike = [all(self._spell(side, [tokens[side][i]]) == b" " + p.encode() for side in (0, 1))
                     for i, p in enumerate(parts)]
            found = iter(self._align([p for p, same in zip(parts, alike) if same]))
            return [next(found) if same else None for same in alike]
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in tokens]
        counts = [np.fromiter(map(len, side), np.int64, len(parts)) for side in tokens]
        ends = [np.cumsum(self.sizes[side][ids[side]]) for side in (0, 1)]
        starts = [np.concatenate(([0], e[:-1])) for e in ends]
        groups = interval_groups(np.concatenate(starts), np.concatenate(ends))
        sides = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        order = np.lexsort((np.concatenate(starts), sides, groups))
        groups, sides = groups[order], sides[order]
        # Each token is written after a sign: ';' starts a group, '|' its second side.
        signs = np.where(np.diff(groups, prepend=-1) > 0, ord(";"), np.where(np.diff(sides, prepend=1) > 0, ord("|"), ord(",")))
        rows = np.column_stack((signs.astype(np.uint8), self.digits[np.concatenate(ids)[order]]))
        written = rows[rows > 0].tobytes()
        text_ends = np.cumsum((rows > 0).sum(1))[np.cumsum(counts[0] + counts[1]) - 1]
        at_a, at_b = overlapping_pairs(starts[0], ends[0], starts[1], ends[1])
        together = ends[0][at_a] == ends[1][at_b]
        at_a, at_b = at_a[together], at_b[together]
        links = (ids[0][at_a] << 32 | ids[1][at_b]).astype("<i8").tobytes()
        link_ends = np.searchsorted(at_a, np.cumsum(counts[0])) * 8
        texts = [written[i:j] for i, j in pairwise([0, *text_ends.tolist()])]
        linked = [links[i:j] for i, j in pairwise([0, *link_ends.tolist()])]
        return list(zip(counts[0].tolist(), counts[1].tolist(), texts, linked))

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
        """Of each text: its number of tokens on either side, its groups, and its linked ids (first << 32 | second)."""
        parts = [self._parts(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        fresh = list({p for some in parts for p in some if p not in self.known})
        self.known.update(zip(fresh, self._align(fresh)))
        for text, some in zip(texts, parts):
            found = list(map(self.known.__getitem__, some))
            if None in found:
                found = [f for f in self._align([text]) if f]  # the parts may differ and the whole agree
            a, b, groups, links = zip(*found) if found else ((), (), (), ())
            yield sum(a), sum(b), b"".join(groups)[1:], np.frombuffer(b"".join(links), "<i8")
        for part in fresh:
            if len(part) > LONGEST_REMEMBERED:
                del self.known[part]


_pairs: dict[str, TokenizerPair] = {}


def align_documents(docs: DataFrame, first: str, second: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokens of every text by two vocabularies, grouped and linked.

    ``first`` is the path of a byte-level vocabulary in the format of the ``tokenizers`` library, ``second``
    that of a ``sentencepiece`` model. Each text is read with one space before it. Returns the
    key, ``n_a`` and ``n_b`` (tokens on either side), ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of
    the tokens between two places where both sides end one) and ``links``: the id pairs whose
    tokens end together, each with how often the text has it. A null or empty text, and one
    whose bytes a vocabulary changes, has no tokens. Special tokens inside a text are plain
    text. Repeated rows stay; extra columns are left out.
    """
    spark = docs.sparkSession
    with open(first, encoding="utf-8") as file:
        first_spec = file.read()
    with open(second, "rb") as file:
        second_model = file.read()
    name = hashlib.sha256(first_spec.encode() + second_model).hexdigest()
    sent = spark.sparkContext.broadcast((first_spec, second_model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _pairs:
            _pairs[name] = TokenizerPair(*sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                some = batch.slice(at, DOCUMENTS_AT_ONCE)
                n_a, n_b, groups, codes, times, sizes = [], [], [], [], [], [0]
                for a, b, text_groups, links in _pairs[name].align(some.column(1).to_pylist()):
                    found, count = np.unique(links, return_counts=True)
                    for column, value in zip((n_a, n_b, groups, codes, times, sizes),
                                             (a, b, text_groups, found, count, len(found))):
                        column.append(value)
                code = np.concatenate(codes)
                pairs = pa.StructArray.from_arrays(
                    [pa.array((code >> 32).astype(np.int32)), pa.array((code & 0xFFFFFFFF).astype(np.int32)),
                     pa.array(np.concatenate(times).astype(np.int32))], ["a", "b", "n"])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pairs)],
                    ["key", "n_a", "n_b", "groups", "links"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(aligned, "key long, n_a long, n_b long, groups string, links array<struct<a:int,b:int,n:int>>")
            .withColumnRenamed("key", key))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in all texts: ``a``, ``b``, ``count``, and ``best``, the highest count of its ``b``.

    Tokens that end together share their last bytes: the shorter one ends the
    longer. The number of pairs is therefore less than the number of bytes in both
    vocabularies (under a million), however many texts there are.
    """
    counts = (aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")))
    return counts.withColumn("best", F.max("count").over(Window.partitionBy("b")))


def run_token_alignment(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies match in every document, and how usual its links are.

    A link is a pair of tokens that end at the same byte. ``n_best`` counts the links whose pair is
    the most frequent one of its second token, ``count_sum`` adds up the frequencies of all links.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = align_documents(docs, os.path.join(folder, FIRST), os.path.join(folder, SECOND))
    digests = found.select(
        "doc_id", "n_a", "n_b", F.when(F.col("n_a") > 0, F.regexp_count("groups", F.lit(";")) + 1).otherwise(0)
        .cast("long").alias("n_groups"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links")
    aligned = stored(digests, "token-alignment").withColumn("row", F.monotonically_increasing_id())
    counts = F.broadcast(stored(link_counts(aligned), "link-counts"))  # bounded by the vocabularies
    links = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", F.inline_outer("links"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return (links.join(counts, ["a", "b"], "left")
            .groupBy("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
            .agg(total("n").alias("n_links"), total(F.when(F.col("count") == F.col("best"), F.col("n"))).alias("n_best"),
                 total(F.col("n") * F.col("count")).alias("count_sum"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
