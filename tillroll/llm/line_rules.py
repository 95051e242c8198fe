"""Quality rules for repetition within a document and boilerplate lines shared across a host's documents.

Boilerplate such as menus, footers and licence notices is detected by frequency rather than content. Lines are
compared by a hash that normalizes whitespace, ASCII case and digits. Only the hashes are shuffled, not the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    lit,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    to_list_array,
    is_duplicated,
    mix_hash,
    distinct_indices_per_owner,
    run_sums,
    expand_runs,
)
from tillroll.llm.prefilter import join_findings, row_key
from tillroll.llm.tasks import Columns, add_text_columns
from tillroll.llm.words import (
    LOWER_CASE,
    NOT_SPACE,
    TextBuffer,
    Words,
    byte_class,
    hash_spans,
)
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_LINE_FEED = byte_class(rb"\n")
_NORMALIZATION_TABLE = LOWER_CASE.translate(bytes.maketrans(b"123456789", b"000000000"))


@dataclass(frozen=True)
class LineRules:
    """Thresholds for boilerplate removal and document filtering.

    Attributes:
        max_documents: A line is removed from a host's documents if it appears in more than this many of them,
            regardless of host size. Exact duplicates count as one document, so duplication alone does not cause
            a text to be dropped.
        max_host_share: If above 0, a line must also appear in more than this fraction of the host's documents to
            be removed. A document's result then depends on how many unrelated documents its host has.
        min_words: Minimum word count of a document, both before and after line removal.
        max_repeat_pct: Maximum percentage of words covered by five-word shingles that repeat within the text.
        max_removed_pct: Maximum percentage of words that can be removed before a document is marked ``depleted``.
    """

    max_documents: int = 5
    max_host_share: float = 0.0
    min_words: int = 10
    max_repeat_pct: int = 20
    max_removed_pct: int = 70


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Compute quality metrics for each document and evaluate them against the rules.

    Rows with a null ``host_col`` are treated as a single host. Documents with no words fail.

    Returns:
        A DataFrame with these columns:

        - ``doc_id``, ``row_key``, ``host``: The document's keys and host.
        - ``n_words``: Number of words, split on ASCII whitespace.
        - ``word_chars``: Number of code points in those words.
        - ``n_symbols``: Number of markup symbols.
        - ``n_dup_lines``: Number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: Number of words covered by repeated shingles.
        - ``removed_lines``: Zero-based indices of the boilerplate lines.
        - ``removed_words``: Number of words in those lines.
        - ``base_failed``: Whether the document fails before line removal.
        - ``depleted``: Whether line removal drops too many words or leaves too few.
        - ``kept``: Whether the document passes both checks.
    """
    keyed = docs.select(row_key().alias("row_key"), col(host_col).alias("host"), "text")
    ddl_fields = [f"{name} bigint" for name in METRIC_COLUMNS] + [
        "lines array<struct<number: int, hash: bigint, words: int>>"
    ]
    metrics = materialize(
        add_text_columns(keyed, _compute_text_metrics, ", ".join(ddl_fields)).drop(
            "text"
        )
    )
    metrics = metrics.withColumn("host_key", xxhash64("host"))

    lines = metrics.select("row_key", "host_key", inline("lines")).withColumn(
        "line", xxhash64("host_key", "hash")
    )
    frequent_lines = materialize(_find_frequent_lines(lines, metrics, rules))
    removals = (
        lookup(lines, frequent_lines, "line", spread_by="row_key", how="inner")
        .groupBy("row_key", "host_key")
        .agg(sort_array(collect_set(struct("number", "words"))).alias("removed"))
    )

    n_words = col("n_words")
    removed_lines = coalesce("removed", array())
    n_removed = aggregate(
        removed_lines["words"],
        lit(0).cast("bigint"),
        lambda total, count: total + count,
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_pct * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < rules.min_words)
        | (100 * n_removed > rules.max_removed_pct * n_words)
    )
    return metrics.join(removals, ["row_key", "host_key"], "left").select(
        "row_key.doc_id",
        "row_key",
        "host",
        *METRIC_COLUMNS,
        removed_lines["number"].alias("removed_lines"),
        n_removed.alias("removed_words"),
        base_failed.alias("base_failed"),
        depleted.alias("depleted"),
        (~base_failed & ~depleted).alias("kept"),
    )


def clean_documents(
    docs: DataFrame, host_col: str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_documents`, with boilerplate lines removed."""
    changes = (
        evaluate_documents(docs, host_col, rules)
        .filter(~col("kept") | (col("removed_words") > 0))
        .groupBy("row_key")
        .agg(collect_set(struct("host", "kept", "removed_lines")).alias("_changes"))
    )
    host_change = get(
        F.filter("_changes", lambda change: change["host"].eqNullSafe(col(host_col))), 0
    )
    remaining_lines = F.filter(
        split("text", "\n"),
        lambda _, idx: ~array_contains(host_change["removed_lines"], idx),
    )
    return (
        join_findings(docs, changes)
        .filter(host_change.isNull() | host_change["kept"])
        .withColumn(
            "text",
            when(host_change.isNull(), col("text")).otherwise(
                array_join(remaining_lines, "\n")
            ),
        )
        .drop("_changes")
    )


def _find_frequent_lines(
    lines: DataFrame, metrics: DataFrame, rules: LineRules
) -> DataFrame:
    n_distinct_docs = count_distinct("row_key.text_hash")
    line_counts = lines.groupBy("host_key", "line").agg(
        n_distinct_docs.alias("with_line")
    )
    frequent_lines = line_counts.filter(col("with_line") > rules.max_documents)
    if not rules.max_host_share:
        return frequent_lines.select("line")
    host_counts = metrics.groupBy("host_key").agg(n_distinct_docs.alias("of_host"))
    return (
        lookup(
            materialize(frequent_lines),
            host_counts,
            "host_key",
            spread_by="line",
            how="inner",
        )
        .filter(col("with_line") > rules.max_host_share * col("of_host"))
        .select("line")
    )


def _compute_text_metrics(strings: pa.Array) -> Columns:
    texts = TextBuffer(strings)
    words = texts.words(NOT_SPACE)
    return {
        "n_words": words.counts,
        "word_chars": run_sums(words.ends - words.starts, words.bounds)
        - texts.count(_CONTINUATION),
        "n_symbols": texts.count(_SYMBOLS),
        "n_repeat_words": _count_repeated_words(words),
        **_compute_line_metrics(texts, words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.shingles(REPEAT_WINDOW)
    repeated_starts = starts[is_duplicated(hashes, words.text_of[starts])]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return run_sums(is_covered, words.bounds)


def _compute_line_metrics(texts: TextBuffer, words: Words) -> Columns:
    """Return each text's exact duplicate line count and per-line index, hash and word count, skipping blank lines."""
    byte_bounds = np.append(0, np.flatnonzero(texts.mask(_LINE_FEED)) + 1)
    word_bounds = np.searchsorted(words.starts, byte_bounds)
    text_idx, line_idx = expand_runs(
        np.diff(np.searchsorted(byte_bounds, texts.bounds))
    )
    word_counts = np.diff(word_bounds)
    word_hashes = hash_spans(
        texts.data.translate(_NORMALIZATION_TABLE), words.starts, words.ends
    )
    normalized_hashes = run_sums(
        mix_hash(word_hashes + expand_runs(word_counts)[1].astype(np.uint64)),
        word_bounds,
    )

    non_blank = np.flatnonzero(word_counts)
    text_idx = text_idx[non_blank]
    exact_hashes = hash_spans(
        texts.data, byte_bounds[non_blank], byte_bounds[non_blank + 1]
    )
    line_counts = np.bincount(text_idx, minlength=len(texts))
    fields = [
        line_idx[non_blank],
        normalized_hashes[non_blank].view(np.int64),
        word_counts[non_blank],
    ]
    return {
        "n_dup_lines": line_counts
        - np.bincount(
            text_idx[distinct_indices_per_owner(exact_hashes, text_idx)],
            minlength=len(texts),
        ),
        "lines": to_list_array(
            pa.StructArray.from_arrays(fields, ["number", "hash", "words"]), line_counts
        ),
    }
