"""Score toxicity with calibrated gradient-boosted trees over a few dense document-level features.

The lexicon is learned from the labels, so it works for any language they cover. It contains the words and stems
that occur almost exclusively in toxic texts, tiered by log-likelihood ratio. Leetspeak is normalized before words
are compared, so ``1d!ot`` matches ``idiot``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from tillroll.llm.arrays import (
    to_list_array,
    mix_hash,
    distinct_indices_per_owner,
    run_sums,
)
from tillroll.llm.boosting import CalibratedTrees, fit_calibrated
from tillroll.llm.examples import sample_labelled_docs
from tillroll.llm.prefilter import BloomFilter
from tillroll.llm.tasks import Columns, add_text_columns, map_slices
from tillroll.llm.words import (
    ALPHANUMERIC,
    LOWER_CASE,
    TextBuffer,
    Words,
    byte_class,
    hash_spans,
)
from tillroll.sources.scratch import materialize

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine ihr euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros contigo
""".split()

# Minimum log-likelihood ratio for each lexicon tier, relative to the overall share of toxic texts.
TIERS = {"weak": 5.5, "fair": 9.0, "strong": 18.0}
MIN_TOXIC_SHARE = 0.7
STEM_BYTES = (4, 5)
NEARBY_WORDS = 5
BURST_WINDOW_WORDS = 50

FEATURES = (
    *(f"{tier}_{measure}" for tier in TIERS for measure in ("count", "density")),
    *("burst", "second_person_density", "aimed_count", "second_person_proximity"),
    *(
        "capitals_rate",
        "exclamation_rate",
        "punctuation_rate",
        "obfuscation_rate",
        "obfuscated_count",
    ),
)

_LEETSPEAK_TRANSLATION = LOWER_CASE.translate(
    bytes.maketrans(b"013457@$!", b"oieastasi")
)
_LEETSPEAK_SYMBOLS = byte_class(rb"[@$!*]")
_NON_LETTER_CHARS = byte_class(rb"[0-9@$!*]")
_RATE_BYTE_CLASSES = (
    byte_class(rb"[A-Z]"),
    byte_class(rb"[!?]"),
    byte_class(rb"[!-/:-@\[-`{-~]"),
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted ``terms`` with their ``toxic`` and ``clean`` document counts, plus the caller's ``listed`` words."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float
    bloom: BloomFilter
    listed: np.ndarray

    def evidence(self, words: Words, training_labels: np.ndarray | None) -> np.ndarray:
        """Return the maximum term weight for each word.

        Pass ``training_labels`` to use leave-one-out counts for training examples. Their features then resemble
        those of unseen texts, so the trees learn how reliable each tier is.
        """
        weights = np.where(np.isin(words.hashes, self.listed), np.inf, 0)
        word_indices, terms = _terms(words)
        candidates = np.flatnonzero(self.bloom.may_hold(terms))
        term_indices = np.minimum(
            np.searchsorted(self.terms, terms[candidates]), len(self.terms) - 1
        )
        is_known = self.terms[term_indices] == terms[candidates]
        word_indices = word_indices[candidates[is_known]]
        term_indices = term_indices[is_known]
        toxic = self.toxic[term_indices]
        clean = self.clean[term_indices]
        if training_labels is not None:
            word_labels = training_labels[words.text_of[word_indices]]
            toxic = toxic - word_labels
            clean = clean - (1 - word_labels)
        share = np.clip(toxic / np.maximum(toxic + clean, 1), 1e-9, 1 - 1e-9)
        log_ratio = toxic * np.log(share / self.toxic_share) + clean * np.log(
            (1 - share) / (1 - self.toxic_share)
        )
        np.maximum.at(
            weights,
            word_indices,
            np.where(share >= max(MIN_TOXIC_SHARE, self.toxic_share), log_ratio, 0),
        )
        return weights


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    classifier: CalibratedTrees

    def score(self, texts: pa.Array) -> Columns:
        return {
            "toxicity": self.classifier.probability(
                extract_dense_features(texts, self.lexicon)
            )
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    listed_words: Sequence[str] = (),
    max_examples: int = 20_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a model on documents drawn by `sample_labelled_docs`. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    ``listed_words`` are added to the lexicon's strongest tier, and ``max_terms`` caps the number of learned terms.
    If there are no toxic examples, every text scores close to 0.
    """
    sample = sample_labelled_docs(
        docs,
        labels.withColumn("toxic", col("toxic").cast("boolean")),
        "toxic",
        max_examples,
    )
    lexicon = _fit_lexicon(sample, listed_words, max_terms)

    def featurize(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            feature_matrix = extract_dense_features(
                batch["text"], lexicon, batch["label"].to_numpy()
            )
            features = to_list_array(
                feature_matrix.ravel(), np.full(len(feature_matrix), len(FEATURES))
            )
            yield {"draw": batch["draw"], "label": batch["label"], "features": features}

    examples = (
        map_slices(sample, featurize, "draw bigint, label int, features array<double>")
        .toArrow()
        .sort_by("draw")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return ToxicityModel(
        lexicon, fit_calibrated(feature_matrix, examples["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` probability column. Null or empty texts are scored as an all-zero feature vector."""
    return add_text_columns(docs, model.score, "toxicity double")


def extract_dense_features(
    strings: pa.Array, lexicon: Lexicon, training_labels: np.ndarray | None = None
) -> np.ndarray:
    """Return one row of `FEATURES` per text. Rates are per word or per byte."""
    texts = TextBuffer(strings)
    words = _tokenize(texts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(texts.bounds)

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[selection], minlength=len(texts))

    def max_per_text(selection: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, words.text_of[selection], values)
        return result

    weights = lexicon.evidence(words, training_labels)
    tier_counts = [count_per_text(weights >= threshold) for threshold in TIERS.values()]
    hits = np.flatnonzero(weights >= TIERS["fair"])
    text_ends = words.bounds[words.text_of[hits] + 1]
    burst_counts = np.searchsorted(
        hits, np.minimum(hits + BURST_WINDOW_WORDS, text_ends)
    ) - np.arange(len(hits))
    second_person_indices = np.flatnonzero(
        np.isin(words.hashes, _hash_words(SECOND_PERSON))
    )
    distances = _nearest_target_distances(hits, second_person_indices, words)

    non_letters = np.flatnonzero(texts.mask(_NON_LETTER_CHARS))
    non_letter_counts = np.searchsorted(non_letters, words.ends) - np.searchsorted(
        non_letters, words.starts
    )
    is_obfuscated = (non_letter_counts > 0) & (
        non_letter_counts < words.ends - words.starts
    )
    columns = [
        *(measure for count in tier_counts for measure in (count, count / n_words)),
        max_per_text(hits, burst_counts),
        count_per_text(second_person_indices) / n_words,
        count_per_text(hits[distances <= NEARBY_WORDS]),
        max_per_text(hits, 1 / np.maximum(distances, 1)),
        *(texts.count(table) / n_bytes for table in _RATE_BYTE_CLASSES),
        run_sums(is_obfuscated, words.bounds) / n_words,
        count_per_text(hits[is_obfuscated[hits]]),
    ]
    return np.stack(columns, axis=1)


def _fit_lexicon(
    sample: DataFrame, listed_words: Sequence[str], max_terms: int
) -> Lexicon:
    def count_terms(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            words = _tokenize(TextBuffer(batch["text"]))
            word_indices, terms = _terms(words)
            distinct_indices = distinct_indices_per_owner(
                terms.view(np.uint64), words.text_of[word_indices]
            )
            distinct_terms, inverse = np.unique(
                terms[distinct_indices], return_inverse=True
            )
            is_toxic = (
                batch["label"].to_numpy()[words.text_of[word_indices[distinct_indices]]]
                == 1
            )
            toxic, clean = (
                np.bincount(inverse[mask], minlength=len(distinct_terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield {"term": distinct_terms, "toxic": toxic, "clean": clean}

    toxic, clean = col("toxic"), col("clean")
    # Also keep terms that would qualify with one fewer clean example, since training uses leave-one-out counts.
    toxic_terms = materialize(
        map_slices(sample, count_terms, "term bigint, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((toxic >= 2) & (toxic >= MIN_TOXIC_SHARE * (toxic + clean - 1)))
        .orderBy(desc(toxic - clean), "term")
        .limit(max_terms)
    )
    n_toxic, n_examples = sample.agg(count_if(col("label") == 1), F.count("*")).first()
    term_columns = (
        column.to_numpy() for column in toxic_terms.toArrow().sort_by("term").columns
    )
    bloom = BloomFilter.of(toxic_terms.select("term"))
    return Lexicon(
        *term_columns,
        (n_toxic + 1) / (n_examples + 2),
        bloom,
        _hash_words(listed_words),
    )


def _tokenize(texts: TextBuffer) -> Words:
    """Split texts into alphanumeric tokens, keeping any leetspeak symbol between two alphanumeric characters."""
    word_mask = texts.mask(ALPHANUMERIC).copy()
    word_mask[1:-1] |= (
        texts.mask(_LEETSPEAK_SYMBOLS)[1:-1] & word_mask[:-2] & word_mask[2:]
    )
    return Words(texts, word_mask, _LEETSPEAK_TRANSLATION)


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return _tokenize(TextBuffer(pa.array([" ".join(words)]))).hashes


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and terms. A word's terms are its own hash and its stem hashes."""
    word_indices = [np.arange(len(words))]
    terms = [words.hashes]
    for size in STEM_BYTES:
        word_indices.append(np.flatnonzero(words.ends - words.starts >= size))
        starts = words.starts[word_indices[-1]]
        terms.append(mix_hash(hash_spans(words.data, starts, starts + size)))
    return np.concatenate(word_indices), np.concatenate(terms).view(np.int64)


def _nearest_target_distances(
    hits: np.ndarray, targets: np.ndarray, words: Words
) -> np.ndarray:
    """Return the distance in words from each hit to the nearest target in the same text, or infinity if none."""
    padded = np.concatenate([[-1], targets, [len(words)]])
    next_indices = np.searchsorted(padded, hits)
    text_indices = words.text_of[hits]
    prev_targets = padded[next_indices - 1]
    next_targets = padded[next_indices]
    backward = np.where(
        prev_targets >= words.bounds[text_indices], hits - prev_targets, np.inf
    )
    return np.minimum(
        backward,
        np.where(
            next_targets < words.bounds[text_indices + 1], next_targets - hits, np.inf
        ),
    )
