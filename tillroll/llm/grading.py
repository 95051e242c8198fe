"""Text quality grading by ordinal regression on hashed features, trained on document ratings.

Each word contributes three features: its spelling, its shape bigram with the previous word, and whether its trigram
repeats in the text. Feature values are square roots of relative frequencies, so they don't scale with text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, octet_length, pmod, sort_array

from tillroll.llm.arrays import is_duplicated, mix_hash
from tillroll.llm.examples import sample_labelled_docs
from tillroll.llm.ordinal import SparseRows, fit_ordinal, tail_probabilities
from tillroll.llm.tasks import Columns, add_text_columns, text_slices
from tillroll.llm.words import LOWER_CASE, NOT_SPACE, TextBuffer

FEATURE_BITS = 17
TEXT_BYTES_PER_SHARD = 16 << 20

# Word shapes map A-Z to "A", a-z and non-ASCII bytes to "a", and digits to "0". ASCII punctuation is unchanged.
_SHAPES = np.arange(256)
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class GradingModel:
    """An ordinal regression model with shared weights and increasing thresholds between consecutive ``grades``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, texts: pa.Array, min_grade: int) -> Columns:
        tail_probs = tail_probabilities(
            hash_features(texts).times(self.weights), self.thresholds
        )
        return {
            "expected_grade": -np.diff(tail_probs) @ self.grades,
            "tail_probability": tail_probs[:, np.searchsorted(self.grades, min_grade)],
        }


def fit_grading_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 20_000,
    ridge: float = 0.1,
) -> GradingModel:
    """Fit a model on a sample of the documents that have ``ratings`` (``doc_id``, integer ``grade``).

    The sample from `sample_labelled_docs` is split into shards of bounded size. Shards are fitted in parallel and
    their parameters averaged. With fewer than two distinct grades there is nothing to fit, so the model always
    predicts the only observed grade, or 0 if there is none.
    """
    sample = sample_labelled_docs(docs, ratings, "grade", max_examples)
    labels, text_bytes = sample.agg(
        sort_array(collect_set("label")), F.sum(octet_length("text"))
    ).first()
    grades = np.array(labels or [0])
    n_features = 1 << FEATURE_BITS
    if len(grades) == 1:
        return GradingModel(grades, np.zeros(n_features), np.zeros(0))

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        features = hash_features(shard["text"].combine_chunks())
        ranks = np.searchsorted(grades, shard["label"])
        parameters = np.concatenate(
            fit_ordinal(features, ranks, len(grades), n_features, ridge)
        )
        return pa.table({"examples": [features.count], "parameters": [parameters]})

    shards = sample.withColumn(
        "shard", pmod("draw", lit(text_bytes // TEXT_BYTES_PER_SHARD + 1))
    )
    fitted = (
        shards.groupBy("shard")
        .applyInArrow(fit_shard, "examples bigint, parameters array<double>")
        .toArrow()
    )
    mean_params = np.average(
        np.stack(fitted["parameters"].to_numpy()),
        axis=0,
        weights=fitted["examples"].to_numpy(),
    )
    return GradingModel(grades, mean_params[:n_features], mean_params[n_features:])


def grade_documents(
    docs: DataFrame, model: GradingModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and the ``kept`` flag.

    A text with no words is graded from the thresholds alone and is never kept.
    """
    schema = "expected_grade double, tail_probability double"
    graded = add_text_columns(docs, lambda texts: model.grade(texts, min_grade), schema)
    has_words = col("text").rlike(r"\S").eqNullSafe(True)
    return graded.withColumn(
        "kept", has_words & (col("tail_probability") >= min_probability)
    )


def hash_features(texts: pa.Array) -> SparseRows:
    """Return a sparse matrix of hashed features with one row per text. Requires at least one text."""
    entries = [
        _sparse_feature_entries(texts[chunk], chunk.start)
        for chunk in text_slices(texts)
    ]
    return SparseRows(len(texts), *map(np.concatenate, zip(*entries)))


def _sparse_feature_entries(
    texts: pa.Array, row_offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    buffer = TextBuffer(texts)
    words = buffer.words(NOT_SPACE, LOWER_CASE)
    data = np.frombuffer(buffer.data, np.uint8)
    shapes = _SHAPES[data[words.starts]] << 8 | _SHAPES[data[words.ends - 1]]
    prev_shapes = np.roll(shapes, 1) * (np.diff(words.text_of, prepend=-1) == 0)
    trigram_starts, trigrams = words.shingles(3)
    is_repeat = np.zeros(len(words), int)
    is_repeat[trigram_starts] = is_duplicated(trigrams, words.text_of[trigram_starts])
    # Cross the repetition flag with a log2 length bucket, which also exposes the text length to the model.
    log_length = np.frexp(words.counts)[1].astype(int)[words.text_of]

    features = np.stack(
        [
            words.hashes,
            mix_hash(prev_shapes << 16 | shapes),
            mix_hash(-2 * log_length - is_repeat),
        ]
    )
    flat_idx = words.text_of << FEATURE_BITS | (features >> (64 - FEATURE_BITS)).view(
        np.int64
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    row_idx = flat_idx >> FEATURE_BITS
    return (
        row_offset + row_idx,
        flat_idx & (1 << FEATURE_BITS) - 1,
        np.sqrt(counts / words.counts[row_idx]),
    )
