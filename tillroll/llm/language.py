"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, which the network processes in batches. It predicts language
probabilities for every byte, and these are mean-pooled into document-level probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tillroll.llm import gru
from tillroll.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    run_offsets,
    expand_runs,
)
from tillroll.llm.tasks import Columns, add_text_columns
from tillroll.llm.words import TextBuffer
from tillroll.operators.ranking import top_n_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 768

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the mapping from its label indices to languages."""

    languages: tuple[str, ...]
    network: gru.Network

    def predict(self, texts: pa.Array) -> Columns:
        pooled = np.zeros((len(texts), len(self.languages)))
        for text_idx, probs in self._read(TextBuffer(texts)):
            np.add.at(pooled, text_idx, probs.sum(axis=1).T)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        language = np.where(
            has_letter,
            np.array(self.languages, object)[pooled.argmax(axis=1)],
            UNDETERMINED,
        )
        score = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1e-9)
        return {
            "lang_pred": language,
            "lang_score": np.where(language == UNDETERMINED, 0, score),
        }

    def spans(self, texts: pa.Array) -> pa.ListArray:
        batch_labels = [
            probs.argmax(axis=0).T[probs.any(axis=0).T]
            for _, probs in self._read(TextBuffer(texts))
        ]
        byte_labels = np.concatenate([np.zeros(0, int), *batch_labels])
        text_bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        span_bounds = np.union1d(run_offsets(byte_labels), text_bounds)
        text_idx = np.searchsorted(text_bounds, span_bounds[:-1], side="right") - 1
        starts = span_bounds[:-1] - text_bounds[text_idx]
        ends = span_bounds[1:] - text_bounds[text_idx]
        languages = pa.array(self.languages).take(byte_labels[span_bounds[:-1]])
        spans = pa.StructArray.from_arrays(
            [languages, starts, ends], ["lang", "start", "end"]
        )
        return to_list_array(spans, np.bincount(text_idx, minlength=len(texts)))

    def _read(self, texts: TextBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and per-byte probabilities for each batch of windows."""
        ends = texts.bounds[1:] - 1
        text_idx, window_idx = expand_runs(
            -((texts.bounds[:-1] - ends) // WINDOW_BYTES)
        )
        starts = texts.bounds[text_idx] + window_idx * WINDOW_BYTES
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            tokens = _build_input_windows(texts, starts[batch], ends[text_idx[batch]])
            yield text_idx[batch], gru.predict_probabilities(self.network, tokens)


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    texts_per_language: int = 1000,
    max_texts: int = 50_000,
    windows_per_text: int = 6,
    units: int = 8,
    steps: int = 250,
) -> LanguageModel:
    """Fit a model on a bounded sample of ``text`` and ``lang``, ignoring rows with no language or no letters.

    Sampling is by text hash, with up to ``texts_per_language`` texts per language and ``max_texts`` in total. Each
    text contributes ``windows_per_text`` windows at pseudorandom offsets. If the sample is empty, the model labels
    every text as undetermined. Increase ``units`` and ``steps`` for more than a handful of languages.
    """
    valid_docs = labelled_docs.filter(
        isnotnull("lang") & col("text").rlike(_LETTER)
    ).select(
        col("lang").cast("string"),
        col("text").cast("binary").alias("bytes"),
        xxhash64("text").alias("draw"),
    )
    n_offsets = greatest(length("bytes") - WINDOW_BYTES // 2, lit(1))
    windows = [
        substring(
            "bytes", pmod(F.hash("draw", lit(window_idx)), n_offsets) + 1, WINDOW_BYTES
        )
        for window_idx in range(windows_per_text)
    ]
    # Keep one text per language and hash bucket, so that no single task has to rank an entire language.
    bucket = pmod("draw", lit(texts_per_language)).alias("slot")
    candidates = valid_docs.select(
        "lang", bucket, "draw", array(*windows).alias("windows")
    )
    sample = (
        top_n_per_group(candidates, ["lang", "slot"], ["draw"], 1)
        .orderBy("slot", "lang")
        .take(max_texts)
    )
    if not sample:
        return LanguageModel(
            (UNDETERMINED,), gru.init_network(1, 1, np.random.default_rng(0))
        )

    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    examples = TextBuffer(
        pa.array([window for row in sample for window in row.windows], pa.binary())
    )
    tokens = _build_input_windows(
        examples, examples.bounds[:-1], examples.bounds[1:] - 1
    )
    return LanguageModel(
        tuple(languages.tolist()),
        gru.train(tokens, labels.repeat(windows_per_text), units, steps),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its probability, ``lang_score``.

    Texts that are null or have no letters get ``und`` and 0. Ties are broken alphabetically.
    """
    return add_text_columns(docs, model.predict, "lang_pred string, lang_score double")


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, the byte ranges with the same predicted language, for splitting mixed-language texts."""
    schema = "lang_spans array<struct<lang: string, start: int, end: int>>"
    return add_text_columns(
        docs, lambda texts: {"lang_spans": model.spans(texts)}, schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run `identify_language` and drop rows that are undetermined, below ``min_score`` or not in ``languages``.

    If ``languages`` is None, every language is allowed.
    """
    allowed = [
        language
        for language in model.languages
        if languages is None or language in languages
    ]
    is_allowed = col("lang_pred").isin(allowed) & (col("lang_pred") != UNDETERMINED)
    return identify_language(docs, model).filter(
        is_allowed & (col("lang_score") >= min_score)
    )


def _build_input_windows(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build the network input for the windows at ``starts``, padding past the ``ends`` of their texts."""
    indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        indices < ends,
        np.frombuffer(texts.data, np.uint8).take(indices, mode="clip"),
        np.int16(gru.PADDING),
    )
