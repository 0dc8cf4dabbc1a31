from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airside.llm import jobs
from airside.llm.quality import (
    classify_quality,
    fit_bradley_terry,
    preference_pairs,
    text_features,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_table_rows


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (1 + np.exp(-differences @ weights))
    fitted = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), 1e-6
    )
    assert fitted == pytest.approx(weights, abs=0.06)


def test_features_are_in_unit_range_and_independent_of_batch():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["row row"]
    batch_features = text_features(pa.array(texts))
    assert ((batch_features >= 0) & (batch_features <= 1)).all()
    assert (
        batch_features == np.vstack([text_features(pa.array([text])) for text in texts])
    ).all()


def test_preference_pairs_rank_good_over_bad_and_respect_limits(spark):
    rows = [(n, int(n < 50)) for n in range(60)] + [
        (None, 1),
        (70, None),
        (71, 5),
        (0, 1),
    ]
    pairs = preference_pairs(
        make_labels(spark, rows), max_documents=20, rivals=2
    ).collect()
    assert len(pairs) == 40 and len({pair.better for pair in pairs}) == 20
    assert all(pair.better < 50 <= pair.worse < 60 for pair in pairs)


def test_rejects_given_fraction_of_lowest_scoring_documents(spark):
    # Synthetic low-quality text: document n ends with n of its 40 words uppercased, each with "!!".
    words = [f"word{first}{second}" for first in "abcde" for second in "abcdefgh"]
    rows = [
        (n, " ".join(words[n:] + [f"{w.upper()}!!" for w in words[:n]]))
        for n in range(40)
    ]
    pairs = [(n, n + 5) for n in range(0, 35, 3)] + [(None, 1), (2, 999)]
    preferences_df = spark.createDataFrame(pairs, "better long, worse long")
    actual = sorted(
        classify_quality(documents(spark, rows), preferences_df, 0.25).collect()
    )
    assert [row.accepted for row in actual] == [True] * 30 + [False] * 10
    scores = [row.score for row in actual]
    assert scores == sorted(scores, reverse=True) and scores[29] >= 0.3 > scores[30]


def test_preserves_edge_case_rows_and_passthrough_columns(spark):
    preferences_df = preference_pairs(
        make_labels(spark, [(1, 1), (12, 1), (7, 0), (2, 0), (10, 0)])
    )
    passthrough_cols = ["doc_id", "text", "score", "strength", "row"]
    actual = classify_quality(
        documents(spark, EDGE_CASE_ROWS), preferences_df, carry=passthrough_cols
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(EDGE_CASE_ROWS)
    assert {(row.strength, row.row) for row in actual} == {("clash", "clash")}
    assert len({row.score for row in actual if row.doc_id == 12}) == 1
    assert {row.score for row in actual if row.doc_id in (2, 3, 4)} == {0.0}
    accepted_ids = {row.doc_id for row in actual if row.accepted}
    assert {1, 12} <= accepted_ids and not accepted_ids & {2, 3, 4, 7, 10}


def test_accepts_all_non_blank_texts_without_preference_pairs(spark):
    preferences_df = preference_pairs(make_labels(spark, [(1, 1)]))
    actual = classify_quality(
        documents(spark, EDGE_CASE_ROWS), preferences_df
    ).collect()
    assert {row.doc_id for row in actual if not row.accepted} == {2, 3, 4}
    assert classify_quality(documents(spark, []), preferences_df).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    actual = jobs.document_quality(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in actual
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= 0.9
