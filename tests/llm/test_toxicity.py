"""Toxicity scores: held-out accuracy, odd texts and missing labels."""

import numpy as np
from pyspark.sql import functions as F

from wattline.llm import queries, toxicity


def test_held_out_labels_are_predicted(spark, data_root):
    labels = spark.read.parquet(f"{data_root('sf0.1')}/labels.parquet")
    found = queries.toxic_documents(spark, data_root("sf0.1")).join(labels, "doc_id").where("held_out")
    caught, toxic, wrong, clean = found.select(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic"),
        F.sum(F.col("predicted") * (1 - F.col("toxic"))), F.sum(1 - F.col("toxic"))).first()
    # About one toxic label in twenty-five has no sign in its text.
    assert toxic > 50 and caught / toxic >= 0.9 and wrong / clean < 0.01


def test_odd_texts_and_missing_labels(spark):
    # The insults and labels are made up for this test.
    rows = [(i, f"you {'dunderhead' if i % 2 else 'friend'} number {i}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "DUNDERHEADS! " * 9000), (102, "a friend"), (None, "dunderhead")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, i % 2) for i in [*range(60), 3]] + [(None, 1), (100, None)], "doc_id long, toxic int")
    got = {(r.doc_id, r.text): r.predicted for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert [got[r] for r in rows[60:]] == [0, 0, 1, 0, 1] and got[rows[1]] == 1 and got[rows[2]] == 0
    untrained = toxicity.train(docs, labels.limit(0))
    assert {r.predicted for r in toxicity.score(docs, untrained).collect()} == {0}
    assert toxicity.score(docs.limit(0), untrained).count() == 0


def test_label_model_weighs_voters_by_accuracy():
    # Ten voters of known accuracy, one of them copied five times, and labels of which 1 in 20 is wrong.
    random = np.random.default_rng(2)
    truth = random.random(6000) < 0.3
    accuracy = np.array([0.95, 0.9, 0.9, 0.85, 0.85, 0.8, 0.8, 0.75, 0.7, 0.6])
    votes = (random.random((6000, 10)) < accuracy) == truth[:, None]
    votes = np.hstack([votes, np.repeat(votes[:, 9:], 5, 1)]).astype(float)
    given = np.where(random.random(6000) < 0.05, ~truth, truth).astype(float)
    found = toxicity.label_posterior(votes, given, accuracy=0.95) > 0.5
    assert (found == truth).mean() > 0.975 > (given == truth).mean() + 0.02
    assert (toxicity.label_posterior(np.zeros((50, 3)), np.arange(50) % 2.0) > 0.5).tolist() == [False, True] * 25


def test_classifier_finds_the_best_weights():
    random = np.random.default_rng(5)
    dense = (random.random((400, 8)) < 0.3).astype(float)
    dense[:, -1] = 1
    target = random.random(400)
    weights = toxicity.fit_linear(*np.nonzero(dense), 8, target)
    slope = dense.T @ (toxicity.logistic(dense @ weights) - target) + np.array([1.0] * 7 + [1e-3]) * weights
    assert np.abs(slope).max() < 1e-4
