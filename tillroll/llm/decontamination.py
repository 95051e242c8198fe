"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each benchmark item is split into sliding windows, and each window is a set of shingles with their offsets. A
document span that meets the containment threshold must contain one of the window's rarest shingles, its *prefix*.
Only prefix shingles are joined with the corpus, so common phrases are never shuffled. Each match determines the start
of a candidate span. Candidates that extend outside the document are dropped; the rest are verified on the actual words.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tillroll.llm.arrays import to_list_array, ranges_to_list_array, expand_runs
from tillroll.llm.phrases import count_phrases, plain_words
from tillroll.llm.prefilter import BloomFilter, join_findings, row_key
from tillroll.llm.tasks import (
    Columns,
    add_text_columns,
    map_slices,
    build_output_schema,
)
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a document span to a benchmark item.

    Attributes:
        window_words: Number of consecutive item words per window. A shorter item forms a single window.
        shingle_words: Number of words per shingle. A shorter window forms a single shingle.
        min_containment_pct: Minimum percentage of a window's shingles that an equal-length span must contain at
            the same offsets. 100 requires an exact match; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment_pct: int = 100

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment_pct <= 100
        ):
            raise ValueError(
                "Windows and shingles need a word, and containment must be from 1 to 100 percent"
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` (``item_id``, ``text``) window in a document.

    The columns are the document's ``row_key``, the word positions ``start`` and ``end`` (exclusive), the
    ``containment`` and the ``item_ids`` containing the window. Items without words never match, duplicate
    items count once, and items with a null id are matched but omitted from ``item_ids``.
    """
    windows = materialize(_build_benchmark_windows(benchmark, rule))
    shingle_sizes = [row.size for row in windows.select("size").distinct().collect()]
    prefixes = materialize(_select_prefix_shingles(windows, docs, shingle_sizes))
    occurrences = materialize(
        _find_prefix_occurrences(
            docs, BloomFilter.of(prefixes.select("shingle")), shingle_sizes, rule
        )
    )

    start = col("position") - col("offset")
    length = F.size("words")
    candidates = (
        lookup(occurrences, prefixes, "shingle", spread_by="row_key", how="inner")
        .filter((start >= 0) & (start + length <= col("n_words")))
        .withColumn(
            "stretch", F.slice("context", start - col("context_start") + 1, length)
        )
    )

    def shingle_matches_at(offset: Column) -> Column:
        return F.slice("words", offset, col("size")) == F.slice(
            "stretch", offset, col("size")
        )

    return (
        candidates.withColumn(
            "contained",
            F.size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches_at)),
        )
        .filter(col("contained") >= col("needed"))
        .select(
            "row_key",
            start.alias("start"),
            (start + length).alias("end"),
            (col("contained") / col("n_shingles")).alias("containment"),
            "item_ids",
        )
        .distinct()
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words in overlaps), ``item_ids`` and ``contaminated`` per document."""
    overlaps = find_overlaps(docs, benchmark, rule)
    overlap_stats = overlaps.groupBy("row_key").agg(
        _count_covered_positions(sort_array(collect_set(struct("start", "end")))).alias(
            "n_hit"
        ),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    keyed_docs = docs.select("doc_id", "text", row_key().alias("row_key"))
    with_word_counts = add_text_columns(
        keyed_docs,
        lambda texts: {"n_words": plain_words(texts).counts},
        "n_words bigint",
    )
    return with_word_counts.join(overlap_stats, "row_key", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that contain any benchmark window."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, rule)
        .select("row_key", lit(True).alias("_contaminated"))
        .distinct()
    )
    return (
        join_findings(docs, contaminated_keys)
        .filter(isnull("_contaminated"))
        .drop("_contaminated")
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct window's ``words``, ``shingles``, shingle ``size``, match threshold (``needed``) and item ids."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = plain_words(batch["text"])
            window_lengths = np.minimum(words.counts, rule.window_words)
            item_idx, position = expand_runs(
                np.where(window_lengths > 0, words.counts - window_lengths + 1, 0)
            )
            start = words.bounds[item_idx] + position
            length = window_lengths[item_idx]
            shingle_size = np.minimum(length, rule.shingle_words)
            window_idx, offset = expand_runs(length - shingle_size + 1)
            hashes = words.phrases(start[window_idx] + offset, shingle_size[window_idx])
            yield {
                "item_id": batch["item_id"].take(item_idx),
                "words": ranges_to_list_array(words.strings(), start, length),
                "shingles": to_list_array(
                    hashes.view(np.int64), length - shingle_size + 1
                ),
                "size": shingle_size,
            }

    items = benchmark.select("item_id", "text")
    return (
        map_slices(
            items,
            generate_windows,
            build_output_schema(
                items,
                "item_id",
                "words array<string>, shingles array<bigint>, size int",
            ),
        )
        .groupBy("words", "shingles", "size")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("n_shingles", F.size("shingles"))
        .withColumn("needed", ceil(col("n_shingles") * rule.min_containment_pct / 100))
    )


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, shingle_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per window and prefix ``shingle``, chosen by lowest corpus frequency, omitting any that never occur."""
    shingles = windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    ).drop("shingles")
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("occurrences"), "shingle", "offset"
    )
    return (
        shingles.join(count_phrases(docs, shingles, shingle_sizes), "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter(
            (col("rank") <= col("n_shingles") - col("needed") + 1)
            & isnotnull("occurrences")
        )
        .drop("rank", "occurrences")
    )


def _find_prefix_occurrences(
    docs: DataFrame,
    prefix_filter: BloomFilter,
    shingle_sizes: Sequence[int],
    rule: OverlapRule,
) -> DataFrame:
    """Find candidate occurrences of prefix shingles, each with enough surrounding words to verify a window."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = plain_words(batch["text"])
            for size in shingle_sizes:
                starts, hashes = words.shingles(size)
                is_candidate = prefix_filter.may_hold(hashes)
                starts = starts[is_candidate]
                margin = rule.window_words - size
                doc_idx = words.text_of[starts]
                doc_start = words.bounds[doc_idx]
                context_start = np.maximum(starts - margin, doc_start)
                context_end = np.minimum(
                    starts + size + margin, words.bounds[doc_idx + 1]
                )
                yield {
                    "row_key": batch["row_key"].take(doc_idx),
                    "shingle": hashes[is_candidate].view(np.int64),
                    "position": starts - doc_start,
                    "n_words": words.counts[doc_idx],
                    "context": ranges_to_list_array(
                        words.strings(), context_start, context_end - context_start
                    ),
                    "context_start": context_start - doc_start,
                }

    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    columns_ddl = "shingle bigint, position int, n_words int, context array<string>, context_start int"
    return map_slices(
        keyed_docs,
        scan_batches,
        build_output_schema(keyed_docs, "row_key", columns_ddl),
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""

    def make_state(count: Column, end: Column) -> Column:
        return struct(count.alias("count"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return make_state(acc["count"] + end - greatest(acc["end"], span["start"]), end)

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["count"]
