"""Test the toxicity model's features and held-out accuracy. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_stored_rows,
)
from tillroll.llm import boosting, queries, toxicity
from tillroll.llm.examples import sample_labelled_docs


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                f"{random_text(n, 20 + n)} zorg{'xyz'[n % 3]}"
                if n % 4 == 0
                else random_text(n, 20 + n)
            ),
        )
        for n in range(120)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (9001, 0),
        (9002, None),
        (None, 1),
        (777, 1),
    ]
    return toxicity.fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows),
        listed_words=["Nitwit"],
    )


def test_extracts_expected_dense_features(model):
    texts = pa.array(["nitwit and you", "A N1TW!T!! said you", "you", ""])
    features = [
        dict(zip(toxicity.FEATURES, row, strict=True))
        for row in toxicity.extract_dense_features(texts, model.lexicon)
    ]
    assert features[1] == {
        **{
            f"{tier}_{name}": value
            for tier in toxicity.TIERS
            for name, value in (("count", 1), ("density", 1 / 4))
        },
        "burst": 1,
        "second_person_density": 1 / 4,
        "aimed_count": 1,
        "second_person_proximity": 1 / 2,
        "capitals_rate": 5 / 20,
        "exclamation_rate": 3 / 20,
        "punctuation_rate": 3 / 20,
        "obfuscation_rate": 1 / 4,
        "obfuscated_count": 1,
    }
    assert not any(features[3].values())


def test_detects_unseen_variants_of_learned_stem_at_any_position(model):
    texts = [
        f"{random_text(500, 30)} Z0RGISH",
        f"{LONG_TEXT} zorgx",
        random_text(501, 30),
        "",
    ]
    assert (model.score(pa.array(texts))["toxicity"] >= 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_scores_every_edge_case_row(spark, model):
    scores = [
        row.toxicity
        for row in toxicity.score_toxicity(
            documents(spark, EDGE_CASE_ROWS), model
        ).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("marks", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_falls_back_to_base_rate_with_too_few_labels(spark, marks, expected):
    fitted_model = toxicity.fit_toxicity_model(
        documents(spark, [(1, "some words")]), labels(spark, marks)
    )
    assert fitted_model.score(pa.array(["other words"]))["toxicity"] == pytest.approx(
        [expected], abs=0.01
    )


def test_sample_is_bounded_and_deduplicated_by_text(spark):
    docs_df = documents(spark, [(n, f"text {n // 2}") for n in range(100)] * 2)
    labels_df = labels(spark, [(n, n % 2) for n in range(1000)])
    assert [
        row.label
        for row in sample_labelled_docs(docs_df, labels_df, "toxic", 100).collect()
    ] == [1] * 50
    assert 5 <= sample_labelled_docs(docs_df, labels_df, "toxic", 10).count() <= 10


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7), 0.8, 0.1)
    fitted_model = boosting.fit_calibrated(
        features[:4000], (rng.random(6000) < true_probs)[:4000].astype(int)
    )
    assert (
        np.abs(fitted_model.probability(features[4000:]) - true_probs[4000:]).mean()
        < 0.05
    )


def test_isotonic_regression_pools_ties_and_violators():
    knots = boosting.fit_isotonic(
        np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 0, 1])
    )
    assert np.interp([0, 1, 2, 3, 4, 5], *knots) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 1, 1]
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    label_by_id = dict(
        read_stored_rows(data_root / "sf0.1", "labels", "doc_id", "toxic")
    )
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    predictions_by_label = [
        [
            row.predicted
            for row in rows
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.01
        and np.mean(predictions_by_label[1]) >= 0.9
    )
