"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.llm import spelling

SYLLABLES = ["an", "na", "ti", "on", "re", "é", "ß", "the", "aa"]


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_variants(words, least_length, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= least_length and n >= 2}
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return out


@pytest.mark.parametrize("least_length", [2, 4, 7])
def test_variants_match_all_pairs(spark, monkeypatch, least_length):
    monkeypatch.setattr(spelling, "FREQUENT", 5)  # so that few words already have frequent grams
    draw = np.random.default_rng(least_length)
    words = []
    for _ in range(250):  # made-up words of a few syllables, some with a changed letter
        word = "".join(draw.choice(SYLLABLES, draw.integers(1, 7)))
        words += [word] * int(draw.choice([1, 2, 3, 40, 400]))
        at = int(draw.integers(0, len(word)))
        words += [word[:at] + word[at + 1:]] * 2 + [word[:at] + "x" + word[at:]] * 20 + [word[:at] + "y" + word[at + 1:]] * 2
    words += [None, "", "aaaaaaaaaa", "aaaaaaaaaa", "aaaaaaaaa", "aaaaaaaaa", "q" * 3000, "q" * 3000, "q" * 2999, "q" * 2999]
    table = spark.createDataFrame([(w, 1, "clash") for w in words], "word string, n int, gram string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
             for r in spelling.spelling_variants(table, least_length).collect()}
    assert found == plain_variants(words, least_length)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ÉtÉ Don't\tXY9zz a-B"), (3, "ß")], "doc_id long, text string")
    found = [(r.doc_id, r.word) for r in spelling.text_words(docs).collect()]
    assert found == [(3, w) for w in ["ÉtÉ", "don", "t", "xy", "zz", "a", "b", "ß"]]
    assert spelling.text_words(docs, 3).count() == 2
    assert spelling.spelling_variants(docs.select(F.col("text").alias("word")).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs.select(F.col("text").alias("word")), 1)


def test_letters_are_compared_before_words(spark):
    draw = np.random.default_rng(1)
    for _ in range(300):
        word = "".join(draw.choice(SYLLABLES, draw.integers(2, 7)))
        at, sign = int(draw.integers(0, len(word))), str(draw.choice(list("abzéß")))
        for near in (word[:at] + word[at + 1:], word[:at] + sign + word[at:], word[:at] + sign + word[at + 1:]):
            assert (spelling.letter_set(word) ^ spelling.letter_set(near)).bit_count() <= 2
    words = spark.createDataFrame([("grammar",), ("grammer",), ("hammers",)], "word string")
    pairs = spelling.near_words(words, 7)
    assert [tuple(r) for r in pairs.collect()] == [("grammar", "grammer")]
    condition = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < condition.find("bit_count") < condition.find("levenshtein")
