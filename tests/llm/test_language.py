"""Test the GRU's gradients and the held-out accuracy of language identification."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_stored_rows
from tillroll.llm import gru, language, queries

COLUMNS = "doc_id bigint, text string, lang string"

# Synthetic languages: two share an alphabet and differ only in letter order; the third has its own alphabet.
UP = "abcd " * 30
DOWN = "dcba " * 30
OTHER = random_text(0, 30, "αβγδ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, text[n:], lang)
        for n in range(10)
        for lang, text in {"up": UP, "down": DOWN, "other": OTHER}.items()
    ]
    invalid_rows = [(None, None, "none"), (20, "123", "digits"), (21, UP, None)]
    return language.fit_language_model(
        documents(spark, rows + invalid_rows, COLUMNS), steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) * 3 for weights in gru.init_network(3, 2, rng))
    )
    symbols = np.array([[1, 2], [2, 3], [3, gru.PADDING], [1, gru.PADDING]])
    labels = np.array([0, 1])

    def compute_loss(perturbed: gru.Network) -> float:
        true_class_probs = gru.predict_probabilities(perturbed, symbols)[
            labels, :, [0, 1]
        ]
        return -np.log(true_class_probs[true_class_probs > 0]).mean()

    for name, gradient in (
        gru.compute_gradients(network, symbols, labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: getattr(network, name) + s}))
            for s in (step, -step)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_prediction_uses_full_text_not_just_prefix(model):
    predictions = model.predict(pa.array([UP, DOWN, OTHER, UP * 400 + DOWN * 600]))
    assert predictions["lang_pred"].tolist() == ["up", "down", "other", "down"]
    assert predictions["lang_score"] == pytest.approx([1, 1, 1, 0.6], abs=0.05)


def test_score_is_independent_of_other_texts_in_batch(model):
    single_scores, batch_scores = (
        model.predict(pa.array(texts))["lang_score"]
        for texts in (["ab c"], [DOWN, "ab c", OTHER])
    )
    assert single_scores[0] == pytest.approx(batch_scores[1], abs=1e-5)


def test_language_spans_cover_every_byte(spark, model):
    rows = [(1, None), (2, UP[:128] + DOWN[:100]), (3, DOWN)]
    labelled = (
        language.label_language_spans(documents(spark, rows), model)
        .select("doc_id", "lang_spans")
        .collect()
    )
    assert sorted(labelled) == [
        (1, []),
        (2, [("up", 0, 128), ("down", 128, 228)]),
        (3, [("down", 0, 150)]),
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = language.identify_language(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and model.languages == (
        "down",
        "other",
        "up",
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)


def test_filter_drops_low_confidence_texts_and_unlisted_languages(spark, model):
    docs_df = documents(spark, enumerate([UP, DOWN, UP + DOWN, "42", None]))
    assert [
        row.doc_id
        for row in language.filter_by_language(
            docs_df, model, 0.8, ["up", "other"]
        ).collect()
    ] == [0]


def test_model_without_training_data_predicts_undetermined(spark):
    untrained_model = language.fit_language_model(documents(spark, [], COLUMNS))
    assert language.identify_language(
        documents(spark, [(1, UP)]), untrained_model
    ).first()[-2:] == ("und", 0)
    assert (
        language.identify_language(documents(spark, []), untrained_model).collect()
        == []
    )


def test_held_out_accuracy_meets_threshold(spark, data_root):
    lang_by_id = dict(
        read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "lang")
    )
    rows = (
        queries.document_languages(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in lang_by_id if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in rows]) >= 0.98
