"""Test the quality classifier on documents with held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm.cotraining import (
    CoTrainingConfig,
    co_train,
    featurize_documents,
    score_quality,
)
from farelake.llm.logistic import LogisticModel, sigmoid
from farelake.llm.tables import read_corpus_table
from tests.llm.support import (
    generate_text,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import values

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int"
SOURCE_COTRAINING = CoTrainingConfig(
    metadata_columns=["source"], picks_per_round=200, confidence=0.8
)


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.normal(5, 2, 20_000), rng.random(20_000), np.ones(20_000)]
    )
    labels = rng.random(20_000) < sigmoid(features @ [1, -2, 0] - 4)
    weights, intercept = LogisticModel.fit(features, labels)
    assert [*weights, intercept] == pytest.approx([1, -2, 0, -4], abs=0.15)


def test_predicts_holdout_labels_with_calibrated_scores(spark, medium_tables):
    docs_df = read_corpus_table(spark, medium_tables, "documents")
    labels_df = read_corpus_table(spark, medium_tables, "labels")
    scores_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_pdf = scores_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    assert holdout_pdf.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.2
    )
    assert (holdout_pdf.kept == holdout_pdf.quality).mean() > 0.96
    assert ((holdout_pdf.score - holdout_pdf.quality) ** 2).mean() < 0.03


def test_content_view_learns_unlabeled_spam_type_from_metadata_pseudo_labels(spark):
    # Synthetic data: one source of high-quality texts, and one with two types of spam.
    doc_types = [("aa", "press"), ("bb", "farm"), ("aa", "press"), ("cc", "farm")]
    rows = [
        (i, generate_text(i, 60, doc_types[i % 4][0]), doc_types[i % 4][1])
        for i in range(400)
    ]
    labels = [(i, 1 - i % 2) for i in range(240) if i % 4 < 2]
    docs_df = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame(labels, LABELS)
    features_df = featurize_documents(docs_df, labels, SOURCE_COTRAINING)

    def score_unlabeled_spam(model):
        scores_df = model.score(features_df.filter("doc_id % 4 = 3"), "doc_id")
        return scores_df.agg(F.avg("content_score")).first()[0]

    baseline_model, _ = co_train(
        features_df, CoTrainingConfig(metadata_columns=["source"], rounds=0)
    )
    cotrained_model, pseudo_labels = co_train(features_df, SOURCE_COTRAINING)
    assert score_unlabeled_spam(cotrained_model) < min(
        0.2, score_unlabeled_spam(baseline_model) - 0.1
    )
    for pseudo_labels_pdf in (table.to_pandas() for table in pseudo_labels.values()):
        assert len(pseudo_labels_pdf) > 200 and pseudo_labels_pdf.doc_id.is_unique
        assert (pseudo_labels_pdf.label == 1 - pseudo_labels_pdf.doc_id % 2).all()


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = [(i, generate_text(i, 50, "aa" if i % 2 else "cc"), None) for i in range(40)]
    rows += [
        (50, None, "s"),
        (51, "", "s"),
        (None, "no id", "s"),
        (52, generate_text(0, 200_000), None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:2], DOCUMENTS), "score", "kept"
    )
    labels = [(i, i % 2) for i in range(40)] * 2 + [
        (50, 0),
        (50, 1),
        (51, None),
        (None, 1),
    ]
    labels = spark.createDataFrame(labels, LABELS)
    with disable_broadcast_joins(spark):
        scored_rows = values(
            score_quality(docs_df, labels, SOURCE_COTRAINING), "doc_id", "score"
        )
    scores = dict(scored_rows)
    assert len(scored_rows) == 46 and all(0 <= score <= 1 for score in scores.values())
    assert scores[50] == pytest.approx(scores[51]) and scores[0] < 0.5 < scores[1]
    assert set(
        values(score_quality(docs_df, labels.limit(0), SOURCE_COTRAINING), "score")
    ) == {0.5}
