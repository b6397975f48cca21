"""Samples drawn by key."""

from __future__ import annotations

from pyspark.sql import functions as F

from casewise.llm.samples import drawn_keys


def test_keys_are_drawn_evenly_and_within_bounds(spark):
    rows = [(i, "many") for i in range(20_000)] + [(i, "few") for i in range(20_000, 20_030)] + [(None, "few"), (5, None)]
    labels = spark.createDataFrame(rows, "doc_id long, grade string").withColumn("draw", F.lit("clash"))
    found = [r.doc_id for r in drawn_keys(labels, "grade", 500).collect()]
    many = [i for i in found if i < 20_000]
    assert len(found) == len(set(found)) and 400 < len(many) < 600
    assert sorted(set(found) - set(many)) == list(range(20_000, 20_030))  # all of a rare label
    assert drawn_keys(labels.limit(0), "grade", 500).count() == 0
