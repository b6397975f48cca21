"""Operators on training text, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casewise.llm import (bpe, embedding_links, grouping, language, mixing, page_text, personal_data, quality,
                          repeated_spans, simhash, winnowing)
from casewise.llm.samples import held_out, labelled_sample

# Nulls, blanks, repeated rows, control characters and a long text; all made up for the tests.
ODD = [None, "", " \t\n", "one", "Two words", "Two words", "three words here", "\x01odd\x01", "é 😀 ß",
       "word " * 3000, "x" * 50_000]


def texts(spark, values, *extra):
    """Rows of (doc_id, text) with columns whose names operators also use inside."""
    rows = [(i, v, "clash", -1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def prose(seed, n, vocabulary=400):
    """Made-up text of ``n`` words."""
    draw = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in draw.integers(0, vocabulary, n))


def smallest_reachable(items, linked):
    """Brute-force groups: smallest item reachable from each."""
    group = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_connected_groups_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (101, 100), (200, 201)]
    found = {r.item: r.group for r in grouping.connected_groups(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 31)}, **{i: 100 for i in range(101, 140)}, 201: 200}
    assert grouping.connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    near = [prose(1, 300).split() for _ in range(4)]
    for i, words in enumerate(near):
        words[10 * i] = "changed"
    values = ODD + [" ".join(w) for w in near] + [prose(i, 60) for i in range(2, 8)]
    rows = {r.key: r for r in simhash.simhash_groups(texts(spark, values)).collect()}
    prints = {i: simhash.simhash(v) for i, v in enumerate(values)}
    groups = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: r.group for k, r in rows.items()} == groups
    assert {k: r["print"] % 2**64 for k, r in rows.items()} == prints
    assert prints[0] == prints[1] == prints[2] == 0
    kept = simhash.drop_near_duplicates(texts(spark, values))
    assert kept.columns == ["doc_id", "text", "source", "size"]
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_lookup_keys_meet_at_three_bits():
    draw = np.random.default_rng(5)
    one = draw.integers(0, 2**64, 500, dtype=np.uint64)
    other = one.copy()
    for i in range(len(other)):
        for bit in draw.choice(64, 1 + i % 3, replace=False):
            other[i] ^= np.uint64(1) << np.uint64(bit)
    sets = []
    for prints in (one, other):
        keys = [set() for _ in prints]
        for row, key in zip(*(a.tolist() for a in simhash.lookup_keys(prints))):
            keys[row].add(key)
        sets.append(keys)
    assert all(a & b for a, b in zip(*sets))


def test_embedding_groups_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    close = base[:10] + draw.normal(scale=0.08, size=(10, 16))
    vectors = [list(map(float, v)) for v in np.vstack([base, close, base[:3]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = {r.key: (r.n_links, r.group) for r in embedding_links.embedding_groups(rows).collect()}
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    groups = smallest_reachable(range(len(vectors)), lambda a, b: linked[a, b])
    assert found == {**{i: (linked[i].sum() - 1, groups[i]) for i in groups},
                     **{len(vectors) + i: (0, len(vectors) + i) for i in range(len(odd))}}


@pytest.mark.parametrize("common", [2.0, 6.0])
def test_near_vectors_with_a_common_direction_are_found(spark, common):
    draw = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    base = unit(unit(draw.normal(size=(400, 64))) + common * np.eye(64)[0])
    across = unit(draw.normal(size=(400, 64)) * (np.arange(64) > 0))
    vectors = np.vstack([base, unit(base + 0.31 * across)])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<double>")
    found = {(r.a, r.b) for r in embedding_links.similar_vectors(rows).collect()}
    cosines = np.triu(unit(vectors) @ unit(vectors).T, 1)
    expected = set(zip(*(i.tolist() for i in np.nonzero(cosines >= 0.95))))
    assert len(expected) >= 300 and found <= expected and len(found) >= 0.995 * len(expected)


def test_pairs_of_a_large_group_come_from_many_tasks(spark):
    draw = np.random.default_rng(3)
    vectors = np.concatenate([np.repeat(draw.normal(size=(1, 16)), 60, axis=0), draw.normal(size=(60, 16))])
    mean, projection = embedding_links.learn_rotation(vectors)
    width = -(-projection.shape[1] // embedding_links.CHUNKS)
    codes = embedding_links._codes(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), mean, projection).view(np.uint64)
    expected = sorted((a, b) for a in range(120) for b in range(a + 1, 120)
                      if min((int(codes[a] ^ codes[b]) >> at * width & (1 << width) - 1).bit_count() for at in range(4)) <= 2)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    lookup = embedding_links._lookup_rows(table, mean, projection)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = embedding_links._candidates(lookup, projection.shape[1], 64).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.a, r.b) for r in found) == expected
    assert len({r.task for r in found if r.b < 60}) > 3


def test_spread_rows_find_arrays_by_their_hashes(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (2, [-0.0, 1.0]), (3, None), (4, []), (5, [float("nan")]), (6, [2.0])],
                                 "n long, v array<float>")
    lookup = spark.createDataFrame([([0.0, 1.0], "a"), (None, "b"), ([], "c"), ([float("nan")], "d")], "v array<float>, name string")
    joined = grouping.spread_join(rows, lookup, "v", "n")
    assert joined.columns == ["n", "v", "name"]
    assert sorted((r.n, r.name) for r in joined.collect()) == [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "d"), (6, None)]
    assert "lookup_hash" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_vectors_of_each_length_link(spark):
    vectors = [[1.0, 2.0, 3.0]] * 3 + [[1.0, 0.0], [1.0, 0.0], [1.0, 0.01], [0.0, 1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r.key: (r.n_links, r.group) for r in embedding_links.embedding_groups(rows).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_words_encode_alike_by_scan_by_heap_and_when_few_are_remembered(monkeypatch):
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        codec = bpe.BytePairCodec(file.read())
    letters = np.random.default_rng(3).choice(list("aeinrst é1"), (300, 12))
    words = ["".join(row) for row in letters] + ["", "a", "é", "aaaaaaa"]
    for word in words:
        assert codec._merge_short(word.encode()) == codec._merge_long(word.encode())
    text = " ".join(words * 2)
    expected = codec.encode(text).tolist()
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 5)
    codec.remembered, codec.remembered_spaced = bpe.RecentWords(), bpe.RecentWords()
    assert codec.encode(text).tolist() == expected
    assert codec.decode(codec.encode(text)) == text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_tokens_match_the_reference_tokenizer(spark):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    values = ODD + ["a <|endoftext|>  b", "don't  stop\n\n now 123 ½", "ab" * 400 + "  \n x", " lead", "trail  "]
    rows = {r.doc_id: r for r in bpe.encode_documents(texts(spark, values), path).collect()}
    for i, value in enumerate(values):
        ids = library.encode(value or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].n_tokens == len(ids)
        assert rows[i].decoded_sha256 == hashlib.sha256((value or "").encode()).hexdigest()


def test_main_text_without_template_and_furniture(spark):
    page = ('<html><head><title>T{0}</title></head><body class="with-sidebar"><header>Site</header><nav>Menu</nav>'
            '<div id="b1"><p>Come to our shop</p></div><div><h1>Art &amp; {0}</h1><p>Bo<b>ld</b> text<br>of {0}'
            '<p>second</p><div class="share">Share</div></div><section id="comments">Nice</section>'
            '<script>var a="</p>"</script><footer>End</footer></body>')
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(6)]
    rows += [(10 + i, "http://b.org/", "<title>same</title><body><div><p>A copied article</p></div>") for i in range(6)]
    rows += [(20, None, None), (21, "x", ""), (22, "x", "<p>" * 2000 + "deep")]
    found = {r.key: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Art & {i} Bold text of {i} second" for i in range(6)},
                     **{10 + i: "A copied article" for i in range(6)}, 20: "", 21: "", 22: "deep"}


def test_articles_keep_rare_shared_boxes_and_named_headings(spark):
    page = ('<title>T{0}</title><body><article><h1>Art {0}</h1><h2 id="social-history">History</h2><p>Text of {0}</p>'
            '<section id="related-work">Work {0}</section><div id="related-posts">More</div><ul><li>Follow us</li></ul>{1}'
            '</article></body>')
    rows = [(i, "http://a.org/", page.format(i, "<table><tr><td>Shared data</td></tr></table>" if i < 5 else ""))
            for i in range(80)]
    rows += [(100 + i, "http://b.org/", f"<title>U{i}</title><p>Plain {i}</p>" + "<ul><li>Rule</li></ul>" * (i < 5))
             for i in range(80)]
    found = {r.key: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Art {i} History Text of {i} Work {i}" + " Shared data" * (i < 5) for i in range(80)},
                     **{100 + i: f"Plain {i}" for i in range(80)}}


def test_boxes_of_changing_words_are_known_by_their_build(spark):
    """Nothing here is named as furniture: only what recurs on the site tells it from the text."""
    page = ('<title>T{0}</title><body><div class="top"><ul>{1}</ul></div><div class="offer">Buy number {0}</div>'
            '<div class="lead"><p>Summary {0}</p></div><div><h1>Art {0}</h1><p>A long enough text on {0}, {0} and {0}</p>'
            '<ul><li>First {0}</li></ul></div><div class="end">Page {0} of the site</div></body>')
    rows = [(i, "http://a.org/", page.format(i, "".join(f"<li>m{i}{j}</li>" for j in range(2 + i % 3)))) for i in range(20)]
    rows += [(100 + i, "http://b.org/", f"<title>U{i}</title><div>Plain {i}</div><ul><li>Item {i}</li></ul>") for i in range(20)]
    found = {r.key: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Summary {i} Art {i} A long enough text on {i}, {i} and {i} First {i}" for i in range(20)},
                     **{100 + i: f"Plain {i} Item {i}" for i in range(20)}}


def test_deeply_nested_boxes_are_hashed_once_each():
    root = page_text.parse_page("<div>x" * 3000)
    boxes, _ = page_text.page_boxes(root)
    assert len(boxes) == 3000


def test_language_of_held_out_documents(spark):
    draw = np.random.default_rng(0)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["zor", "xen", "quu"]}
    values = [(i, " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(30)), lang)
              for i in range(80) for lang in [("aa", "bb")[i % 2]]] + [(900, None, "aa"), (901, "12 !", None), (902, "", "bb")]
    docs = spark.createDataFrame(values, "doc_id long, text string, lang string")
    network = language.train_network(docs.where(~held_out("doc_id")))
    found = {r.doc.doc_id: r for r in language.identify_language(docs, network).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, t, lang in values[:80])
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert language.train_network(docs.limit(0)) is None
    assert labelled_sample(docs.limit(0), "lang", "text", 5) == []


def test_copies_of_one_text_leave_room_for_other_labels(spark):
    for copied in ("copy 1", "copy 2", "copy 3", "copy 4", "copy 5", "copy 6", "copy 7", "copy 8"):
        rows = [(i, copied, "en") for i in range(600)] + [(1000 + i, f"text {i}", "es") for i in range(30)]
        docs = spark.createDataFrame(rows + [(None, copied, "fr")] * 300, "doc_id long, text string, lang string")
        found = Counter(label for label, _ in labelled_sample(docs, "lang", "text", 50))
        assert 25 <= found["en"] <= 100 and found["es"] == 30 and found["fr"] <= 100


def test_repeated_spans_match_brute_force(spark):
    shared = prose(1, 60)
    values = ODD + [f"{prose(i, 40)} {shared} {prose(i + 50, 20)}" for i in range(5)] + [prose(9, 35), prose(9, 35),
                                                                                       prose(9, 36), f"{shared} {shared}"]
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", v or "") for i, v in enumerate(values)}
    counts = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    rows = {r.key: r for r in repeated_spans.remove_repeated_spans(texts(spark, values)).collect()}
    for key, own in words.items():
        covered = {j for i in range(len(own) - 34) if counts[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        left = [w for i, w in enumerate(own) if i not in covered]
        assert (rows[key].n_words, rows[key].n_removed, rows[key].kept) == (len(own), len(covered), " ".join(left))


def test_winnowing_keeps_a_shared_hash(spark):
    shared = " ".join(f"s{i}" for i in range(winnowing.GRAM + winnowing.WINDOW - 1))
    values = ODD + [f"{prose(1, 40)} {shared} {prose(2, 9)}", f"{prose(3, 17)} {shared}"]
    rows = {r.doc_id: set(r.h) for r in texts(spark, values).select(
        "doc_id", winnowing.kept_hashes(winnowing.winnow("text")).alias("h")).collect()}
    assert rows[len(ODD)] & rows[len(ODD) + 1]
    assert rows[0] == rows[1] == rows[2] and rows[4] == rows[5]


def test_spliced_text_follows_descending_keys(spark):
    rows = {r.key: r.edited for r in winnowing.with_spliced_text(texts(spark, ODD)).collect()}
    own = [v or "" for v in ODD]
    for key, value in enumerate(own):
        cut = len(value) // 3
        assert rows[key] == value[:len(value) - cut] + own[key - 1][:cut]
    assert winnowing.with_spliced_text(texts(spark, [])).count() == 0


def test_personal_data_spans_and_masking(spark):
    # Made-up addresses and numbers; the card and account numbers are the usual public examples.
    values = ODD + ["a@b.c_x@d.ee and a@b@c.d", "1.2.3.4.5 256.1.1.1 10.0.0.1", "card 4111 1111 1111 1111, 4111111111111112",
                    "tel +1 (017) 555-7713", "iban DE89 3704 0044 0532 0130 00 ssn 123-45-6789 or 123-45-6789",
              "me@x.org " * 700, "DE89 3704 0044 0532 0130 00 BIC: X", "to DE89 3704 0044 0532 0130 00 Please",
              "NO93 8601 1117 947 GB82WEST12345698765432 ssn" + " " * 38 + "123-45-6789"]
    rows = {r.doc.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
            for r in personal_data.find_personal_data(texts(spark, values)).collect()}
    n = len(ODD)
    assert all(not rows[i] for i in range(n))
    assert rows[n] == [("email", 0, 5), ("email", 5, 12), ("email", 19, 24)]
    assert rows[n + 1] == [("ip", 0, 7), ("ip", 20, 28)]
    assert rows[n + 2] == [("card", 5, 24)]
    assert rows[n + 3] == [("phone", 4, 21)]
    assert [k for k, _, _ in rows[n + 4]] == ["iban", "national_id", "national_id"]
    assert rows[n + 5] == [("email", 9 * i, 9 * i + 8) for i in range(700)]
    assert rows[n + 6] == [("iban", 0, 27)] and rows[n + 7] == [("iban", 3, 30)]
    assert rows[n + 8] == [("iban", 0, 18), ("iban", 19, 41)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(texts(spark, values)).collect()}
    assert [masked[i] for i in range(n)] == ODD
    assert masked[n + 3] == "tel <phone>"


def test_grades_of_held_out_texts():
    draw = np.random.default_rng(0)
    def made(grade):
        words = prose(draw.integers(1 << 30), int(draw.integers(20, 200))).split()
        if grade == 1:
            words = [w + "%%" for w in words]
        if grade == 0:
            words[3:3] = ["vile", "awful"]
        return " ".join(words)
    grades = [i % 3 for i in range(900)]
    model = quality.fit_grades([made(g) for g in grades], grades)
    reach = model.reach(np.array([model.weights[quality.features(made(g), {})].sum() for g in grades]))
    assert ((reach > 0.5).sum(axis=1) == grades).mean() > 0.9
    assert (np.diff(model.thresholds) > 0).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_encoded_corpus_keeps_the_training_order(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 20), "abc"[i % 3]) for i in range(200)],
                                 "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    expected = [r.doc_id for r in mixed.collect()]
    mixed.repartition(7).write.parquet(f"{scratch}/mixed")
    rows = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mixed"), "").collect()
    assert [r.doc_id for r in rows] == expected
    assert [r.position for r in rows] == sorted(r.position for r in rows)


def test_source_targets_and_taken_words(spark):
    values = [(i, prose(i, 1 + i % 40), [None, "a", "b", "c", "c", "c"][i % 6]) for i in range(600)] + [(700, None, "d")]
    docs = spark.createDataFrame(values, "doc_id long, text string, source string")
    rows = mixing.plan_mix(docs).collect()
    sizes = Counter()
    for _, text, source in values:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(200):  # common level by bisection
        level = (low + high) / 2
        total = sum(min(2 * sizes[s], level * weight[s]) for s in order)
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    for s in order:
        own = [r for r in rows if r.source == s]
        target = min(2 * sizes[s], low * weight[s])
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert all(0 <= r.taken <= 2 * r.size for r in rows) and len(rows) == len(values)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.plan_mix(docs).collect()), key=str)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
