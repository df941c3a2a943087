"""The toxicity classifier on made-up texts in which one word gives toxic ones away."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from unitecon.llm import toxicity
from unitecon.operators.relational import probably_in


def made_up_rows(count):
    draw = random.Random(9)
    for i in range(count):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randint(5, 60))]
        toxic = int(i % 4 == 0)
        if toxic:
            words.insert(draw.randrange(len(words)), "vile" + draw.choice("abcdefgh"))
        yield i, "xy"[i % 3 == 0], " ".join(words), toxic


def test_held_out_rows_are_told_apart(spark):
    rows = spark.createDataFrame(list(made_up_rows(1500)), "doc_id bigint, lang string, text string, toxic int")
    net = toxicity.train_toxicity(rows, rows.where(~toxicity.held_out()).select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(rows, net).withColumnRenamed("toxic", "found").join(rows, "doc_id").where(toxicity.held_out())
    right = scored.where((F.col("score") >= toxicity.THRESHOLD) == (F.col("toxic") == 1)).count()
    assert right >= 0.97 * scored.count()
    assert scored.where(F.col("found") == (F.col("toxic") == 1)).count() >= 0.97 * scored.count()
    assert set(net.thresholds) == {None, "x", "y"}


def test_odd_rows_have_scores(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    for known in (labels, labels.limit(0)):
        rows = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, known)).collect()
        assert len(rows) == 13 and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id in (3, 4, 5)}) == 1
    empty = no_docs.withColumn("lang", F.lit(""))
    assert toxicity.score_toxicity(empty, None).count() == 0


def test_thresholds_part_the_labels():
    assert toxicity.best_threshold(np.array([0.1, 0.9, 0.3]), np.array([0, 1, 0])) == 0.6
    assert toxicity.best_threshold(np.array([0.1, 0.9]), np.array([0, 0])) == toxicity.THRESHOLD


def test_every_labelled_row_is_learnt_from(spark):
    """A made-up word that gives few toxic texts away is learnt, though most of them are outside the first draw."""
    rows = [(i, "x" if i % 300 else "rare", text + " grimword" * (i % 20 == 1), int(toxic or i % 20 == 1)) for i, _, text, toxic in made_up_rows(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, toxic int")
    how = toxicity.Training(rows=60)
    net = toxicity.train_toxicity(docs, docs.select("doc_id", "toxic"), how)
    fresh = toxicity.Network.fresh(how)
    assert set(net.thresholds) == {None, "x"}
    used = {int(row) for _, _, text, _ in rows for row in np.unique(toxicity.word_rows(text.encode(), how.buckets))}
    moved = set(np.flatnonzero((net.words != fresh.words).any(axis=1)))
    assert moved <= used and len(moved) > 0.9 * len(used)
    assert net.score(toxicity.word_rows(b"w1 w2 grimword w3 w4", how.buckets)) > toxicity.THRESHOLD
    assert net.score(toxicity.word_rows(b"w1 w2 w3 w4", how.buckets)) < 0.5


def test_texts_without_a_label_are_not_shuffled(spark):
    """Few rows are left for the join with the labels, and none that it needs is missing."""
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    known = docs.where("doc_id % 4 = 1").select(F.col("doc_id").cast("int").alias("id"))
    left = probably_in(docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None))), "doc_id", known, "id")
    assert left.columns == docs.columns
    assert left.where("doc_id % 4 = 1").count() == 5_000
    assert left.count() < 6_500
    assert probably_in(docs, "doc_id", known.limit(0), "id").count() == 0
