"""Tests for ordinal regression (gradient check, parameter recovery) and quality grading (held-out accuracy)."""

import numpy as np
import pytest

from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_stored_rows
from tillroll.llm import grading, ordinal, queries


def to_sparse_rows(matrix: np.ndarray) -> ordinal.SparseRows:
    return ordinal.SparseRows(
        len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)]
    )


def make_ratings_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, grade int")


def make_text_for_grade(grade: int, seed: int) -> str:
    """Generate synthetic text with fewer noisy words at higher grades."""
    words = random_text(seed, 40).split()
    n_noisy = {1: 40, 2: 20, 5: 0}[grade]
    return " ".join([f"{word.upper()}!!" for word in words[:n_noisy]] + words[n_noisy:])


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    loss_args = (
        to_sparse_rows(rng.normal(size=(30, 4))),
        rng.integers(4, size=30),
        4,
        0.3,
    )
    params = rng.normal(size=7)
    step = rng.normal(0, 1e-6, 7)
    loss_plus, loss_minus = (
        ordinal.penalised_loss(params + delta, *loss_args)[0] for delta in (step, -step)
    )
    assert ordinal.penalised_loss(params, *loss_args)[1] @ step == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-5
    )


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    weights = [2, -1]
    thresholds = [-2, 0, 0.5]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = ordinal.fit_ordinal(to_sparse_rows(features), grades, 4, 2, ridge=0.1)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.1)


def test_shard_averaged_model_ranks_unseen_texts_by_grade(spark, monkeypatch):
    monkeypatch.setattr(grading, "TEXT_BYTES_PER_SHARD", 40_000)
    grades = [(n, (1, 2, 5)[n % 3]) for n in range(300)]
    docs = documents(
        spark,
        [(n, make_text_for_grade(grade, n)) for n, grade in grades] + EDGE_CASE_ROWS,
    )
    model = grading.fit_grading_model(
        docs,
        make_ratings_df(spark, [*grades, (9001, 1), (9002, None), (None, 9), (0, 1)]),
    )
    assert (
        model.grades.tolist() == [1, 2, 5] and model.thresholds[0] < model.thresholds[1]
    )

    unseen_docs = [(grade, make_text_for_grade(grade, 1000)) for grade in (1, 2, 5)]
    rows = grading.grade_documents(
        documents(spark, unseen_docs + EDGE_CASE_ROWS), model, min_grade=2
    ).collect()
    assert [row.expected_grade for row in rows[:3]] == pytest.approx([1, 2, 5], abs=0.6)
    assert [row.kept for row in rows[:6]] == [False, True, True, False, False, False]
    assert len(rows) == 3 + len(EDGE_CASE_ROWS) and all(
        0 <= row.tail_probability <= 1 for row in rows
    )


@pytest.mark.parametrize(
    ("grades", "expected"), [([], (0, 0, False)), ([(1, 3)], (3, 1, True))]
)
def test_predicts_constant_with_fewer_than_two_grades(spark, grades, expected):
    docs = documents(spark, [(1, "some words")])
    model = grading.fit_grading_model(docs, make_ratings_df(spark, grades))
    graded_df = grading.grade_documents(docs, model, 1)
    assert (
        graded_df.select("expected_grade", "tail_probability", "kept").first()
        == expected
    )
    assert grading.grade_documents(documents(spark, []), model, 1).collect() == []


def test_quality_filter_accuracy_on_held_out_documents(spark, data_root):
    labels = dict(read_stored_rows(data_root / "sf0.01", "labels", "doc_id", "quality"))
    rows = (
        queries.quality_grades(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        >= 0.97
    )
