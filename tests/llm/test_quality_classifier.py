"""The quality classifier: its parts against plain versions, and its accuracy on labels it never saw."""

import numpy as np
from pyspark.sql import functions as F

from lakegmv.llm import jobs, quality_classifier
from tests.conftest import data_root


def test_trees_learn_what_no_single_statistic_tells():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 5))
    labels = ((rows[:, 1] > 0.4) ^ (rows[:, 3] > 0.7)).astype(float)
    trees = quality_classifier.grow(rows[:2000], labels[:2000])
    scores = trees.scores(rows)
    assert ((scores >= 0.5) == labels)[2000:].mean() > 0.97
    for row, score in zip(rows[:40], scores):  # one by one, node by node
        odds = trees.start
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + (row[feature[node]] > threshold[node])
            odds += leaf[node - len(feature)]
        assert np.isclose(score, 1 / (1 + np.exp(-odds)))


def test_labels_of_one_kind_or_none():
    for labels, want in (([], 0.5), ([1.0] * 9, 0.95), ([0.0] * 9, 0.05)):
        rows = np.ones((len(labels), 3))
        assert np.allclose(quality_classifier.grow(rows, np.array(labels)).scores(np.ones((2, 3))), want)


def test_statistics_of_a_small_text():
    found = dict(zip(quality_classifier.STATISTICS, quality_classifier.statistics("Aa bb aa bb aa\n\nbb! é")))
    assert found["bytes"] == 22 and found["words"] == 7 and found["distinct_words"] == 5 / 7 and found["commonest_word"] == 2 / 7
    assert found["words_a_line"] == 3.5 and found["upper"] == 1 / 22 and found["other_bytes"] == 2 / 22 and found["repeated_lines"] == 0
    assert quality_classifier.statistics(None) == quality_classifier.statistics("") == [0.0] * len(quality_classifier.STATISTICS)
    assert len(quality_classifier.statistics(" \n")) == len(quality_classifier.STATISTICS)


def test_scores_of_odd_texts(spark, docs, no_docs, texts):
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(12)] + [(3, None, "x"), (999, 1, "x"), (5, 1, "x")],
                                   "doc_id long, quality int, text string")
    model = quality_classifier.train(docs, labels, "quality")
    rows = docs.select("doc_id", quality_classifier.quality_score(spark, F.col("text"), model).alias("score")).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == docs.count() and all(0 < s < 1 for s in scores.values()) and scores[0] == scores[1]
    again = quality_classifier.train(docs.repartition(7), labels.repartition(5), "quality")
    assert all(np.array_equal(a, b) for a, b in zip(model, again))
    for nothing in (quality_classifier.train(no_docs, labels, "quality"), quality_classifier.train(docs, labels.limit(0), "quality")):
        assert {r[0] for r in docs.select(quality_classifier.quality_score(spark, F.col("text"), nothing)).collect()} == {0.5}


def test_the_sample_is_bounded(spark, docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).distinct()
    few = quality_classifier.train(docs, labels, "quality", sample_rows=1)
    assert len(few.leaf) == 0


def test_held_out_labels_are_predicted(spark):
    folder = f"{data_root()}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality IS NOT NULL")
    rows = jobs.document_quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 5 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert np.mean(np.array(good)[:, None] > np.array(bad)) > 0.99
