"""Detect and redact personal data (PII) by bootstrapping from identifiers with a recognizable format.

These identifiers are the seeds, and their context words form patterns such as ``reach me _``. Patterns and the
values they match form a bipartite graph. Each iteration scores a pattern by how many of its values are known, then
adds the remaining values of high-confidence patterns to the known set. Known values are redacted corpus-wide.

Words, short codes and grouped digits are too common to use for scoring patterns. These slot *fillers* are redacted
when they follow a cue or match a trusted pattern. Their other occurrences are also redacted, unless the value is a
common word or number.

See Agichtein and Gravano, "Snowball" (2000), and Pantel and Pennacchiotti, "Espresso" (2006).
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    inline,
    isnull,
    lit,
    nvl,
    product,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.llm.arrays import to_list_array, ranges_to_list_array, run_offsets
from tillroll.llm.identifiers import (
    KINDS,
    find_candidate_spans,
    find_filler_spans,
    is_distinctive,
    find_verified_spans,
)
from tillroll.llm.phrases import count_phrases, plain_words
from tillroll.llm.prefilter import BloomFilter, row_key, split_by_findings
from tillroll.llm.tasks import Columns, add_text_columns, map_slices, sanitized_text
from tillroll.llm.words import TextBuffer, Words, byte_class, hash_spans
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

DISCOVERED_KIND = "identifier"

# Keywords that precede a credential or personal ID number. They are trusted as patterns from the first iteration.
CUES = (
    "password",
    "passwd",
    "token",
    "api key",
    "ssn",
    "iban",
    "passport number",
    "account number",
)

# A pattern is the one or two words before a value, or the two after it.
_CONTEXT_SIZES = np.array([1, 2, 2])
_CONTEXT_IS_BEFORE = np.array([True, True, False])

# Every candidate and filler contains or is adjacent to one of these bytes. 0x9C ends a UTF-8 opening curly quote.
_TRIGGER_BYTES = byte_class(rb"""[0-9@=:"'\x9C]""")
_CHARACTER_START = byte_class(rb"[^\x80-\xBF]")
_LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z]")
_WORD_BOUNDED_SPAN = re.compile(r"\w(?:.*\w)?", re.DOTALL)
_SPAN_FIELDS_DDL = "start: int, end: int, value: bigint, contexts: array<struct<pattern: string, shingle: bigint>>"
_MENTIONS_DDL = f"""mentions array<struct<kind: string, is_seed: boolean, {_SPAN_FIELDS_DDL}>>,
    fillers array<struct<is_cued: boolean, is_distinctive: boolean, head: bigint, bytes: int, {_SPAN_FIELDS_DDL}>>"""


@dataclass(frozen=True)
class BootstrapSettings:
    """Criteria for trusting a pattern during bootstrapping.

    Attributes:
        min_support: Minimum number of distinct known values the pattern must match.
        min_selectivity: Minimum fraction of the pattern's corpus occurrences in which a candidate identifier
            fills its slot. This excludes words such as "the", which precede seeds only by chance.
        min_confidence: Minimum mean score of the pattern's values. Unknown values score 0, and the mean is
            smoothed with one extra zero.
        damping: Maximum score of a discovered value, so that confidence decays with distance from the seeds.
        cues: Lowercase phrases of one or two words. Any candidate identifier that follows one is accepted.
    """

    min_support: int = 3
    min_selectivity: float = 0.25
    min_confidence: float = 0.5
    damping: float = 0.9
    cues: tuple[str, ...] = CUES


class PersonalDataSearch:
    """Detect personal data in a corpus. The constructor scans it eagerly and bootstraps until no pattern is added.

    ``known`` optionally supplies extra seeds of any format in a ``text`` column. They are matched exactly, on word
    boundaries. Identifiers are stored only as hashes, except when one appears in the context words of another.

    Attributes:
        patterns: The trusted patterns, each with its ``confidence`` and ``support`` (number of known values).
    """

    def __init__(
        self,
        docs: DataFrame,
        settings: BootstrapSettings = BootstrapSettings(),
        known: DataFrame | None = None,
    ):
        keyed = docs.select(row_key().alias("row_key"), "text")
        annotated = add_text_columns(
            keyed, lambda texts: _find_mentions(texts, settings.cues), _MENTIONS_DDL
        )
        self._documents = materialize(annotated.drop("text"))
        self._mentions = self._documents.select("row_key", inline("mentions"))
        seeds = self._mentions.filter("is_seed").select("value")
        if known is not None:
            hashed_known = add_text_columns(
                known.select("text"),
                _compute_value_keys,
                "value bigint, head bigint, bytes int",
            )
            known_values = materialize(hashed_known.drop("text").filter("bytes > 0"))
            self._add_mentions(keyed, known_values)
            seeds = seeds.union(known_values.select("value"))
        self.patterns, values = _bootstrap(
            _build_pattern_graph(self._mentions, docs, settings), seeds, settings
        )

        self._fillers = materialize(
            _select_trusted_fillers(self._documents, self.patterns, settings)
        )
        rare_values = _select_rare_values(self._fillers, keyed, settings)
        self._add_mentions(keyed, rare_values)
        self._values = materialize(
            values.select("value").union(rare_values.select("value")).distinct()
        )

    def spans(self) -> DataFrame:
        """Return each document's ``doc_id``, ``row_key`` and ``spans`` (``kind``, ``start`` and ``end``).

        Offsets are in code points and ``end`` is exclusive. Verified spans come first, in `KINDS` order, followed
        by ``identifier`` spans, which never overlap them. A null text has no spans.
        """
        candidates = self._mentions.filter(col("kind") == DISCOVERED_KIND).drop(
            "contexts"
        )
        span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
        discovered = (
            lookup(candidates, self._values, "value", spread_by="row_key", how="inner")
            .select("row_key", "start", "end")
            .union(self._fillers.select("row_key", "start", "end"))
            .transform(_merge_overlaps)
            .groupBy("row_key")
            .agg(sort_array(collect_list(span)).alias("discovered"))
        )
        verified = transform(
            filter_verified_spans("mentions"),
            lambda span: span.dropFields("is_seed", "value", "contexts"),
        )
        return (
            self._documents.select("row_key", verified.alias("verified"))
            .join(discovered, "row_key", "left")
            .select(
                "row_key.doc_id",
                "row_key",
                concat("verified", nvl("discovered", array())).alias("spans"),
            )
        )

    def _add_mentions(self, keyed: DataFrame, targets: DataFrame) -> None:
        """Add every occurrence of the materialized ``targets`` as a candidate mention, regardless of format."""
        if targets.isEmpty():
            return
        annotated = add_text_columns(
            keyed,
            _ValueMatcher(targets).mentions,
            f"found array<struct<{_SPAN_FIELDS_DDL}>>",
        )
        candidates = materialize(annotated.select("row_key", inline("found")))
        exact_matches = lookup(
            candidates,
            targets.select("value").distinct(),
            "value",
            spread_by="row_key",
            how="inner",
        )
        new_mentions = exact_matches.withColumns(
            {"kind": lit(DISCOVERED_KIND), "is_seed": lit(False)}
        )
        self._mentions = self._mentions.unionByName(new_mentions)


class _ValueMatcher:
    """Match values by hash, first-word hash (``head``) and length (``bytes``). May return false positives."""

    def __init__(self, targets: DataFrame):
        self._bloom = BloomFilter.of(
            targets.select(explode(array(bitwise_not("head"), "value")))
        )
        self._lengths = [
            length for (length,) in targets.select("bytes").distinct().collect()
        ]

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values, counts = np.unique(
                self._matches(TextBuffer(batch["text"]))[:, -1], return_counts=True
            )
            yield {"value": values, "occurrences": counts}

    def mentions(self, strings: pa.Array) -> Columns:
        texts = TextBuffer(strings)
        matches = self._matches(texts)
        char_to_byte = np.flatnonzero(texts.mask(_CHARACTER_START))
        first_char = np.searchsorted(char_to_byte, texts.bounds[matches[:, :1]])
        matches[:, 1:3] = np.searchsorted(char_to_byte, matches[:, 1:3]) - first_char

        bounds = run_offsets(matches[:, 0])
        matched_idx, records = matches[bounds[:-1], 0], []
        for i, text in enumerate(strings.take(matched_idx).to_pylist()):
            spans = matches[bounds[i] : bounds[i + 1], 1:].tolist()
            records += [
                (i, *span)
                for span in _find_uncovered_spans(text, spans, _find_text_spans(text))
            ]
        records = np.array(
            records, [("text", int), ("start", int), ("end", int), ("value", np.int64)]
        )
        fields = _compute_span_features(strings.take(matched_idx), records) | {
            "value": records["value"].copy()
        }
        del fields["head"], fields["bytes"]
        return {
            "found": _group_by_text(fields, matched_idx[records["text"]], len(strings))
        }

    def _matches(self, texts: TextBuffer) -> np.ndarray:
        """Return one (text index, start byte, end byte, hash) row per match, sorted by position."""
        is_boundary = _word_boundaries(texts)
        boundaries = np.flatnonzero(is_boundary)
        head_starts = boundaries[:-1][
            self._bloom.may_hold(
                ~hash_spans(texts.data, boundaries[:-1], boundaries[1:])
            )
        ]
        text_idx = np.searchsorted(texts.bounds, head_starts, side="right") - 1
        matches = []
        for length in self._lengths:
            is_valid = (
                head_starts + length < texts.bounds[text_idx + 1]
            ) & is_boundary.take(head_starts + length, mode="clip")
            starts = head_starts[is_valid]
            hashes = hash_spans(texts.data, starts, starts + length).view(np.int64)
            matches.append(
                np.stack([text_idx[is_valid], starts, starts + length, hashes], axis=1)[
                    self._bloom.may_hold(hashes)
                ]
            )
        matches = np.concatenate(matches)
        return matches[np.argsort(matches[:, 1])]


def filter_verified_spans(spans: Column | str) -> Column:
    """Return only the spans that were verified by format."""
    return F.filter(spans, lambda span: span["kind"].isin(*KINDS))


def redact(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each personal data span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Texts with no spans, including null texts, are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _replace(text.as_py(), text_spans.as_py() or [])
                for text, text_spans in zip(texts, spans)
            ],
            pa.string(),
        )

    spans = PersonalDataSearch(docs, settings, known).spans().filter(size("spans") > 0)
    unmatched, joined = split_by_findings(
        docs, spans.select("row_key", col("spans").alias("_spans")).distinct()
    )
    redacted_text = when(isnull("_spans"), col("text")).otherwise(
        redact_texts(sanitized_text(), "_spans")
    )
    # Rebalance to run this UDF in its own stage, avoiding a second Python worker alongside the Bloom filter's.
    return unmatched.unionByName(
        joined.hint("rebalance").withColumn("text", redacted_text).drop("_spans")
    )


def _build_pattern_graph(
    mentions: DataFrame, docs: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Materialize the (``pattern``, ``value``) edges of the patterns that are eligible to become trusted."""
    edges = materialize(
        mentions.select("value", inline("contexts"))
        .groupBy("pattern", "shingle", "value")
        .count()
    )
    is_cue = col("pattern").isin([f"{cue} _" for cue in settings.cues])
    patterns = materialize(
        edges.groupBy("pattern", "shingle")
        .agg(count("*").alias("values"), F.sum("count").alias("filled"))
        .filter(is_cue | (col("values") >= settings.min_support))
    )
    selective_patterns = materialize(
        patterns.join(
            count_phrases(docs, patterns, np.unique(_CONTEXT_SIZES).tolist()), "shingle"
        )
        .filter(
            is_cue | (col("filled") >= settings.min_selectivity * col("occurrences"))
        )
        .select("pattern", "values", is_cue.alias("is_cue"))
    )
    return materialize(
        lookup(
            edges.select("pattern", "value"),
            selective_patterns,
            "pattern",
            spread_by="value",
            how="inner",
        )
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and known values at convergence. Scores never decrease, so neither set shrinks."""
    values = materialize(seeds.distinct().withColumn("score", lit(1.0)))
    n_trusted = 0
    while True:
        confidence = when(col("is_cue"), 1.0).otherwise(
            F.sum("score") / (col("values") + 1)
        )
        meets_thresholds = (col("support") >= settings.min_support) & (
            col("confidence") >= settings.min_confidence
        )
        patterns = materialize(
            lookup(graph, values, "value", spread_by="pattern")
            .groupBy("pattern", "values", "is_cue")
            .agg(
                F.round(confidence, 9).alias("confidence"),
                count("score").alias("support"),
            )
            .filter(col("is_cue") | meets_thresholds)
            .select("pattern", "confidence", "support")
        )
        prev_n_trusted = n_trusted
        n_trusted = patterns.count()
        if n_trusted == prev_n_trusted:
            return patterns, values
        propagated_scores = (
            lookup(graph, patterns, "pattern", spread_by="value", how="inner")
            .groupBy("value")
            .agg(
                (settings.damping * (1 - product(1 - col("confidence")))).alias("score")
            )
        )
        values = materialize(
            values.unionByName(propagated_scores)
            .groupBy("value")
            .agg(F.max("score").alias("score"))
        )


def _select_trusted_fillers(
    documents: DataFrame, patterns: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return fillers that follow a cue or match a trusted pattern. ``copies`` counts the identical source rows."""
    fillers = documents.select("row_key", inline("fillers"))
    cue_patterns = [f"{cue} _" for cue in settings.cues]
    is_cued = col("is_cued") | exists(
        "contexts", lambda context: context["pattern"].isin(cue_patterns)
    )
    uncued = (
        fillers.filter(~is_cued)
        .withColumn("pattern", explode("contexts.pattern"))
        .drop("contexts")
    )
    pattern_matches = lookup(
        uncued, patterns.select("pattern"), "pattern", spread_by="row_key", how="inner"
    )
    span_cols = ["row_key", "start", "end", "value", "head", "bytes", "is_distinctive"]
    return (
        pattern_matches.unionByName(fillers.filter(is_cued), allowMissingColumns=True)
        .repartition("row_key")
        .groupBy(*span_cols, "pattern")
        .count()
        .groupBy(*span_cols)
        .agg(F.max("count").alias("copies"))
    )


def _select_rare_values(
    fillers: DataFrame, docs: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Materialize the filler values to redact corpus-wide, excluding common ones such as "the" in "token: the"."""
    if fillers.isEmpty():
        return fillers
    values = fillers.groupBy("value", "head", "bytes", "is_distinctive").agg(
        F.sum("copies").alias("filled")
    )
    values = materialize(values)
    ambiguous = values.filter("NOT is_distinctive")
    if ambiguous.isEmpty():
        return values
    partial_counts = map_slices(
        docs.select("text"),
        _ValueMatcher(ambiguous).counts,
        "value bigint, occurrences bigint",
    )
    totals = partial_counts.groupBy("value").agg(
        F.sum("occurrences").alias("occurrences")
    )
    is_selective = col("filled") >= settings.min_selectivity * col("occurrences")
    return materialize(
        values.join(totals, "value", "left").filter(
            col("is_distinctive") | is_selective
        )
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    """Merge overlapping and duplicate spans within each document."""
    window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "opening",
            when(col("start") >= coalesce(prev_max_end, lit(0)), col("start")),
        )
        .withColumn("start", F.max("opening").over(window))
        .groupBy("row_key", "start")
        .agg(F.max("end").alias("end"))
    )


def _find_mentions(all_texts: pa.Array, cues: Sequence[str]) -> Columns:
    """Extract each text's verified spans, candidate identifiers and fillers, with their hashes and contexts."""
    candidate_idx = np.flatnonzero(TextBuffer(all_texts).count(_TRIGGER_BYTES))
    strings = all_texts.take(candidate_idx)
    mentions = []
    fillers = []
    for i, text in enumerate(strings.to_pylist()):
        spans = _find_text_spans(text)
        mentions += [
            (i, start, end, kind, is_seed) for kind, start, end, is_seed in spans
        ]
        # Deduplicate by offsets. A cued span sorts last, so it takes precedence.
        cued_by_span = {
            (start, end): cued
            for start, end, cued in sorted(
                _find_uncovered_spans(text, find_filler_spans(text, cues), spans)
            )
        }
        fillers += [
            (i, *span, cued, is_distinctive(text[slice(*span)]))
            for span, cued in cued_by_span.items()
        ]

    def build_span_column(rows: list[tuple], **extra_fields: type) -> pa.ListArray:
        records = np.array(
            rows, [("text", int), ("start", int), ("end", int), *extra_fields.items()]
        )
        fields = {
            name: pa.array(records[name].tolist()) for name in extra_fields
        } | _compute_span_features(strings, records)
        if "kind" in extra_fields:
            del fields["head"], fields["bytes"]
        return _group_by_text(fields, candidate_idx[records["text"]], len(all_texts))

    return {
        "mentions": build_span_column(mentions, kind=object, is_seed=bool),
        "fillers": build_span_column(fillers, is_cued=bool, is_distinctive=bool),
    }


def _compute_span_features(strings: pa.Array, spans: np.ndarray) -> dict:
    """Compute hashes and contexts for spans given as a ``text`` index and ``start``/``end`` code point offsets."""
    unique_idx, text_idx = np.unique(spans["text"], return_inverse=True)
    strings = strings.take(unique_idx)
    texts = TextBuffer(strings)
    char_to_byte = np.flatnonzero(texts.mask(_CHARACTER_START))
    first_char = np.searchsorted(char_to_byte, texts.bounds[text_idx])
    starts, ends = (
        char_to_byte[first_char + spans[field]] for field in ("start", "end")
    )
    return {
        "head": _hash_first_words(texts, starts, ends),
        "bytes": ends - starts,
        "start": spans["start"].copy(),
        "end": spans["end"].copy(),
        "value": hash_spans(texts.data, starts, ends).view(np.int64),
        "contexts": _extract_context_patterns(
            plain_words(strings), text_idx, starts, ends
        ),
    }


def _group_by_text(fields: dict, text: np.ndarray, n_texts: int) -> pa.ListArray:
    return to_list_array(
        pa.record_batch(fields).to_struct_array(), np.bincount(text, minlength=n_texts)
    )


def _find_uncovered_spans(
    text: str, spans: Iterable[Sequence], existing: list[tuple[str, int, int, bool]]
) -> Iterator[tuple]:
    """Yield the spans that are not already in ``existing``.

    If a span overlaps a verified span, yield its non-overlapping parts, trimmed to word boundaries.
    """
    seen = {(start, end) for _, start, end, _ in existing}
    is_uncovered = np.ones(len(text), bool)
    for kind, start, end, _ in existing:
        is_uncovered[start:end] = kind == DISCOVERED_KIND
    for start, end, payload in spans:
        if start == end or (start, end) in seen:
            continue
        if is_uncovered[start:end].all():
            yield start, end, payload
            continue
        split_points = start + np.flatnonzero(
            np.diff(is_uncovered[start:end], prepend=False, append=False)
        )
        matches = (
            _WORD_BOUNDED_SPAN.search(text, *bounds)
            for bounds in split_points.reshape(-1, 2).tolist()
        )
        yield from ((*match.span(), payload) for match in matches if match)


def _find_text_spans(text: str) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_verified_spans(text)]
    is_covered = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        is_covered[start:end] = True
    for start, end, is_seed in find_candidate_spans(text):
        if not is_covered[start:end].any():
            is_covered[start:end] = True
            spans.append((DISCOVERED_KIND, start, end, is_seed))
    return spans


def _extract_context_patterns(
    words: Words, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Return the context patterns of each byte span, skipping any that would cross a text boundary."""
    before = np.searchsorted(words.ends, starts, side="right")
    after = np.searchsorted(words.starts, ends)
    first_word = np.where(
        _CONTEXT_IS_BEFORE, before[:, None] - _CONTEXT_SIZES, after[:, None]
    )
    in_bounds = (first_word >= words.bounds[text, None]) & (
        first_word + _CONTEXT_SIZES <= words.bounds[text + 1, None]
    )
    first_word = first_word[in_bounds]
    context_idx = np.nonzero(in_bounds)[1]
    phrases = pc.binary_join(
        ranges_to_list_array(words.strings(), first_word, _CONTEXT_SIZES[context_idx]),
        " ",
    )
    with_slot = [
        pc.binary_join_element_wise(*parts, " ")
        for parts in ((phrases, "_"), ("_", phrases))
    ]
    fields = {
        "pattern": pc.if_else(_CONTEXT_IS_BEFORE[context_idx], *with_slot),
        "shingle": words.phrases(first_word, _CONTEXT_SIZES[context_idx]).view(
            np.int64
        ),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(), in_bounds.sum(axis=1)
    )


def _compute_value_keys(strings: pa.Array) -> Columns:
    texts = TextBuffer(strings)
    starts = texts.bounds[:-1]
    ends = texts.bounds[1:] - 1
    hashes = hash_spans(texts.data, starts, ends).view(np.int64)
    return {
        "value": hashes,
        "head": _hash_first_words(texts, starts, ends),
        "bytes": ends - starts,
    }


def _word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return a mask of byte offsets where a value can start or end without splitting an ASCII alphanumeric run."""
    is_alnum = texts.mask(_LETTER_OR_DIGIT)
    return texts.mask(_CHARACTER_START) & ~(is_alnum & np.roll(is_alnum, 1))


def _hash_first_words(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte span up to the first word boundary after its start (see `_word_boundaries`)."""
    boundaries = np.append(np.flatnonzero(_word_boundaries(texts)), len(texts.data))
    next_boundary = boundaries[np.searchsorted(boundaries, starts, side="right")]
    return hash_spans(texts.data, starts, np.minimum(next_boundary, ends)).view(
        np.int64
    )


def _replace(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
