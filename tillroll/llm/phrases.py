"""Count occurrences of target phrases across a corpus. Words are alphanumeric runs, with A-Z lowercased."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import concat_in_batches
from tillroll.llm.prefilter import BloomFilter
from tillroll.llm.tasks import Columns, map_slices
from tillroll.llm.words import ALPHANUMERIC, LOWER_CASE, TextBuffer, Words

# Each task pre-aggregates this many matches at a time, so it emits only a few rows for a frequent phrase.
MATCHES_PER_FLUSH = 1 << 22


def plain_words(texts: pa.Array) -> Words:
    """Split texts into words, dropping punctuation and lowercasing A-Z. All non-ASCII characters count as letters."""
    return TextBuffer(texts).words(ALPHANUMERIC, LOWER_CASE)


def count_phrases(
    docs: DataFrame, targets: DataFrame, shingle_sizes: Sequence[int]
) -> DataFrame:
    """Count the ``occurrences`` of each ``shingle`` hash in the materialized ``targets`` DataFrame.

    ``shingle_sizes`` lists the phrase lengths in words. Phrases that never occur are omitted, and Bloom filter
    false positives may add rows for phrases that are not in ``targets``.
    """
    bloom = BloomFilter.of(targets.select("shingle"))

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            words = plain_words(batch["text"])
            for _, hashes in map(words.shingles, shingle_sizes):
                yield hashes[bloom.may_hold(hashes)]

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for matches in concat_in_batches(find_matches(batches), MATCHES_PER_FLUSH):
            shingles, counts = np.unique(matches, return_counts=True)
            yield {"shingle": shingles.view(np.int64), "occurrences": counts}

    partial_counts = map_slices(
        docs.select("text"), count_matches, "shingle bigint, occurrences bigint"
    )
    return partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )
