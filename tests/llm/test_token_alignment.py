"""Token alignment against the two libraries and a plain walk over their tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casewise.llm import token_alignment
from casewise.llm.bpe import _byte_letters

# Made-up texts: loose white space, special tokens as text, signs that a vocabulary changes, long runs.
TEXTS = [None, "", " ", "x", " x", "x ", "two words", "two words", "a  b", "a\n b", "a \nb", "\ttab  ", "a ▁ b",
         "<|endoftext|> <s> <0x0A> </s>", "it's 12 345, isn't it?", "é \U0001f600 ß 中文 汉字",
         "a b a  b", "word " * 2000 + "end", "ab" * 400, "odd \x00 sign"]


def plain_alignment(text, first, second):
    """Token counts, groups and linked ids of one text."""
    letters = _byte_letters()
    nothing = 0, 0, [], []
    if not text:
        return nothing
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    spelled_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                 else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if {b"".join(spelled_a), b"".join(spelled_b)} != {(" " + text).encode()}:
        return nothing
    ends_a, ends_b = (np.cumsum([len(t) for t in side]).tolist() for side in (spelled_a, spelled_b))
    groups, links, i, j = [], [], 0, 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(cut) + 1, ends_b.index(cut) + 1
        groups.append(",".join(map(str, a[i:to_a])) + "|" + ",".join(map(str, b[j:to_b])))
        links.append((a[to_a - 1], b[to_b - 1]))
        i, j = to_a, to_b
    return len(a), len(b), groups, links


def test_alignment_matches_a_plain_walk(spark, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.FIRST))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.SECOND))
    # Columns whose names are also used inside.
    rows = [(i, t, 7, "clash") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n int, links string").write.parquet(f"{scratch}/documents.parquet")
    expected = [plain_alignment(t, first, second) for t in TEXTS]
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    found = {r.doc_id: r for r in token_alignment.run_token_alignment(spark, scratch).collect()}
    assert len(found) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links)), TEXTS[i]
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(empty, os.path.join(folder, token_alignment.FIRST),
                                           os.path.join(folder, token_alignment.SECOND)).count() == 0


def test_overlapping_intervals():
    starts, ends = np.array([0, 2, 5, 0, 1, 5]), np.array([2, 5, 8, 1, 5, 8])
    assert token_alignment.interval_groups(starts, ends).tolist() == [0, 0, 1, 0, 0, 1]
    a, b = token_alignment.overlapping_pairs(starts[:3], ends[:3], starts[3:], ends[3:])
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2)]
