"""Word model scores: the counts against plain Python, the model on texts it has not seen."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from casewise.llm import word_model

# Made-up texts with odd white space, signs, repeated rows and a long one.
TEXTS = [None, "", "  ", "One", "one ONE\tone\x0bÉ é", "the cat", "the cat", "a\x00b a b a b", "end",
         "x" * 5000 + " y", "word " * 3000]


def plain_scores(texts, learned):
    words = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + [""]
    counts = Counter(w for t, use in zip(texts, learned) if use for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    return [(len(words(t)), sum(counts[w] > 0 for w in words(t)),
             sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words(t))) for t in texts]


@pytest.mark.parametrize("frequent", [3, 1000])
def test_counts_match_plain_python(spark, monkeypatch, frequent):
    monkeypatch.setattr(word_model, "FREQUENT_WORDS", frequent)  # with few frequent words, the rest is joined
    monkeypatch.setattr(word_model, "BYTES_AT_ONCE", 1000)
    rows = [(i, t, i % 4 != 3, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean, rare string")
    model, counts = word_model.train_word_model(docs.where("learned"))
    found = {r.doc_id: r for r in word_model.score_texts(docs, model, counts).collect()}
    expected = plain_scores(TEXTS, [r[2] for r in rows])
    for i, (n_tokens, n_known, base) in enumerate(expected):
        assert (found[i].n_tokens, found[i].n_known) == (n_tokens, n_known)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score < 0
    assert model.words == sum(n for (n, *_), r in zip(expected, rows) if r[2])
    # All words of a class and an unknown one share its whole probability.
    known = {r.word: r.n for r in counts.collect()}
    assert sum(n + 0.5 for n in known.values()) + 0.5 * word_model.CLASSES == pytest.approx(
        (10 ** model.class_size).sum())


def test_model_learns_the_order_of_words(spark):
    draw = np.random.default_rng(1)
    languages = [[f"{a}{b}" for a in "bdfg" for b in ("aro", "iru", "elo")], [f"{a}{b}" for a in "kpst" for b in ("um", "ix", "ach")]]
    rows = [(i, " ".join(draw.choice(languages[i % 2], 60))) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model, counts = word_model.train_word_model(docs.where("doc_id >= 60"))
    unseen = word_model.score_texts(docs.where("doc_id < 60"), model, counts).collect()
    gain = [(r.score - r.base_score) / r.n_tokens for r in unseen]
    # Knowing which of two languages a text is in is worth log10(2) a word; the model finds over half of that.
    assert np.mean(gain) > math.log10(2) / 2 and np.mean(np.array(gain) > 0) > 0.95


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model, counts = word_model.train_word_model(none)
    assert word_model.score_texts(none, model, counts).count() == 0
    row = word_model.score_texts(spark.createDataFrame([(1, "a b")], none.schema), model, counts).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
