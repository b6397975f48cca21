"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Text is cut into short words by the vocabulary's pattern. A word starts as
single bytes; one array holds its parts, from boundary to boundary, and one beside
it the rank of the pair that starts at each. The pair of least rank is merged by
deleting the boundary inside it and refreshing the two neighbouring ranks, until no
pair has a rank. Encoded words are remembered by each worker.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# Contractions, letters, digits and other signs, each with one space before them, then white space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Scanning for the least rank takes the square of a word's length; longer words use a heap.
LONG_WORD = 256
REMEMBERED_WORDS = 120_000
# Documents whose ids a worker holds at a time.
DOCUMENTS_AT_ONCE = 256
# A space that does not belong to the word after it.
LOOSE_SPACE = re.compile(r" (?:\s|$)")
NO_RANK = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class RecentWords:
    """Encoded words in two halves: when the recent half is full, it replaces the older one.

    Words in use move back to the recent half, so common words outlast rare ones.
    """

    def __init__(self) -> None:
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def get_older(self, word: str) -> bytes | None:
        return self.older.get(word)

    def get(self, word: str) -> bytes | None:
        encoded = self.recent.get(word)
        if encoded is None:
            encoded = self.older.get(word)
            if encoded is not None:
                self.add(word, encoded)
        return encoded

    def add(self, word: str, encoded: bytes) -> None:
        if len(word) > LONG_WORD:
            return
        if len(self.recent) >= REMEMBERED_WORDS:
            # The recent half keeps its identity: callers may hold its lookup.
            self.older = self.recent.copy()
            self.recent.clear()
        self.recent[word] = encoded


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        id_of = {self.bytes_of[i]: i for i in ids.values()}
        self.first_ids = [id_of.get(bytes([b]), -1) for b in range(256)]
        # A pair of token ids is looked up as one number: left * size + right.
        self.size = max(self.bytes_of) + 1
        self.rank_of: dict[int, int] = {}
        self.joined: list[int] = []
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.rank_of.setdefault(ids[left] * self.size + ids[right], rank)
            self.joined.append(ids[left + right])
        self.first_ranks = {(a, b): self.rank_of.get(self.first_ids[a] * self.size + self.first_ids[b], NO_RANK)
                            for a in range(256) for b in range(256)}
        self.words = regex.compile(WORDS)
        self.special_words = regex.compile("|".join(
            f"({regex.escape(t)})" for t in sorted(self.special, key=len, reverse=True))) if self.special else None
        self.remembered = RecentWords()
        self.remembered_spaced = RecentWords()

    def _merge_short(self, word: bytes) -> list[int]:
        rank_of, joined, size = self.rank_of.get, self.joined, self.size
        parts = [self.first_ids[b] for b in word]
        ranks = list(map(self.first_ranks.__getitem__, zip(word, word[1:])))
        while ranks:
            least = min(ranks)
            if least == NO_RANK:
                break
            at = ranks.index(least)
            parts[at] = merged = joined[least]
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(merged * size + parts[at + 1], NO_RANK)
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] * size + merged, NO_RANK)
        return parts

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges in the same order, with the pairs in a heap and the parts in a linked list."""
        n = len(word)
        parts = [self.first_ids[b] for b in word]
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        alive = [True] * n
        heap: list[tuple[int, int, int, int]] = []

        def push(i: int) -> None:
            j = end[i]
            if j < n:
                rank = self.rank_of.get(parts[i] * self.size + parts[j])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, j, end[j]))

        for i in range(n):
            push(i)
        while heap:
            rank, i, j, k = heapq.heappop(heap)
            if not alive[i] or end[i] != j or end[j] != k:
                continue
            parts[i] = self.joined[rank]
            alive[j], end[i] = False, k
            if k < n:
                before[k] = i
            push(i)
            if before[i] >= 0:
                push(before[i])
        return [parts[i] for i in range(n) if alive[i]]

    def _merge(self, word: str) -> bytes:
        raw = word.encode("utf-8", "replace")
        parts = self._merge_short(raw) if len(raw) <= LONG_WORD else self._merge_long(raw)
        return struct.pack(f"<{len(parts)}I", *parts)

    def _encode_word(self, word: str) -> bytes:
        encoded = self.remembered.get(word)
        if encoded is None:
            encoded = self._merge(word)
            self.remembered.add(word, encoded)
        return encoded

    def _encode_part(self, part: str) -> bytes:
        return b"".join(map(self._encode_word, self.words.findall(part)))

    def _encode_spaced(self, part: str) -> bytes:
        encoded = self.remembered_spaced.get_older(part)
        if encoded is None:
            one_word = part.isascii() and (part.isalpha() or part.isdigit())
            encoded = self._merge(" " + part) if one_word else self._encode_part(" " + part)
        self.remembered_spaced.add(part, encoded)
        return encoded

    def _encode_plain(self, text: str) -> list[bytes]:
        """Encode text without special tokens, in parts that start at a space before a word.

        No word reaches over such a place, so parts can be encoded, and remembered, one by one.
        """
        parts = text.split(" ")
        if LOOSE_SPACE.search(text):
            starts = [i for i, p in enumerate(parts) if not i or p and not p[0].isspace()]
            parts = [" ".join(parts[i:j]) for i, j in zip(starts, [*starts[1:], len(parts)])]
        known, encode = self.remembered_spaced.recent.get, self._encode_spaced
        return [self._encode_part(parts[0]), *[known(p) or encode(p) for p in parts[1:]]]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text (unsigned 32-bit). The vocabulary's special tokens are recognised; null is empty."""
        if not text:
            return np.empty(0, "<u4")
        out: list[bytes] = []
        for piece in self.special_words.split(text) if self.special_words else [text]:
            if piece in self.special:
                out.append(np.array([self.special[piece]], "<u4").tobytes())
            elif piece:
                out += self._encode_plain(piece)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special tokens included; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def shared_codec(spark: SparkSession, path: str) -> Callable[[], BytePairCodec]:
    """A function that gives each worker process its codec; the file at ``path`` is read here and sent to all."""
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    name = hashlib.sha256(vocabulary.encode()).hexdigest()
    sent = spark.sparkContext.broadcast(vocabulary)

    def codec() -> BytePairCodec:
        if name not in _codecs:
            _codecs[name] = BytePairCodec(sent.value)
        return _codecs[name]

    return codec


def decode_tokens(spark: SparkSession, ids: str | Column, path: str) -> Column:
    """Text of each array of token ids; empty for a null or empty array."""
    codec = shared_codec(spark, path)

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        return pd.Series(["" if a is None else codec().decode(np.asarray(a)) for a in arrays])

    return decoded(ids)


def encode_documents(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id",
                     carried: Sequence[str] = ()) -> DataFrame:
    """Encode every text and decode it again.

    Returns the key, ``n_tokens``, ``ids`` (an array of integers), two digests and
    the ``carried`` input columns, in the order of the input.
    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. Null texts count as empty;
    repeated rows stay.
    """
    codec = shared_codec(docs.sparkSession, path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                some = batch.slice(at, DOCUMENTS_AT_ONCE)
                ids = [codec().encode(t.as_py()) for t in some.column(1)]
                back = [hashlib.sha256(codec().decode(i).encode("utf-8")).hexdigest() for i in ids]
                counts = np.array([len(i) for i in ids], np.int64)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(counts),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32))),
                     pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids]), pa.array(back),
                     *some.columns[2:]],
                    ["key", "n_tokens", "ids", "ids_sha256", "decoded_sha256", *carried])

    schema = "key long, n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string"
    schema += "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in carried)
    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *carried)
            .mapInArrow(encoded, schema)
            .withColumnRenamed("key", key))


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, vocabulary_path()).drop("ids")
