"""Word n-gram sets, partitioned into fragments of the global n-gram order.

N-grams are ordered by hash. Level ``k`` splits the hash range into ``2**k`` equal-width fragments, and the part of
a set within one fragment is a *segment*. Two sets that differ in ``d`` n-grams differ in at most ``d`` segments.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix_hash,
    run_sums,
    expand_runs,
    is_run_start,
)
from tillroll.llm.words import LOWER_CASE, NOT_SPACE, TextBuffer

# Overlaps are counted at a coarse level. At a fine level, one parity bit per fragment lower-bounds the difference.
COUNTING_LEVEL = 3
PARITY_LEVEL = 11
PARITY_WORDS = 2**PARITY_LEVEL // 64

# Extra fragments beyond the number that may differ, so a few empty or frequent segments don't produce a candidate.
_SPARE_FRAGMENTS = 8
_FRAGMENTS_PER_DIFFERENCE = 1.25


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``shingle_words``-gram sets have a Jaccard similarity of at least ``min_pct``%."""

    shingle_words: int = 5
    min_pct: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_pct <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def tolerance(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum number of n-grams by which a matching set can differ."""
        return sizes * (100 - self.min_pct) // self.min_pct

    def level(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the partition level used to compare it with sets at least as large."""
        return np.ceil(
            np.log2(
                _FRAGMENTS_PER_DIFFERENCE * self.tolerance(sizes) + _SPARE_FRAGMENTS
            )
        ).astype(int)


class Signatures(NamedTuple):
    """Segment ``hashes``, stored as one contiguous run per ``text`` and ``level``.

    A matching set shares at least ``needed`` of a run's hashes. ``owner`` is a hash of the run's set and level.
    """

    text: np.ndarray
    level: np.ndarray
    owner: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray


class ShingleSets:
    """The distinct n-grams of each text in a batch, sorted by hash.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than n words is a single n-gram.
    """

    def __init__(self, texts: pa.Array, similarity: Similarity):
        words = TextBuffer(texts).words(NOT_SPACE, LOWER_CASE)
        shingle_starts, hashes = words.shingles(similarity.shingle_words)
        short_texts = np.flatnonzero(
            (words.counts > 0) & (words.counts < similarity.shingle_words)
        )
        insert_at = np.searchsorted(shingle_starts, words.bounds[short_texts])
        hashes = np.insert(
            hashes,
            insert_at,
            words.phrases(words.bounds[short_texts], words.counts[short_texts]),
        )
        text_idx = np.insert(words.text_of[shingle_starts], insert_at, short_texts)
        for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_idx)) + 1):
            text_hashes.sort()

        distinct = is_run_start(text_idx, hashes)
        self.similarity = similarity
        self.hashes = hashes[distinct]
        self.bounds = np.searchsorted(text_idx[distinct], np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)
        self.digests = np.stack(
            [
                run_sums(part, self.bounds)
                for part in (self.hashes, mix_hash(self.hashes))
            ],
            axis=1,
        )

    def signatures(self) -> Signatures:
        """Hash each non-empty set's segments at its own level and at the levels of smaller sets it could match."""
        max_level = self.similarity.level(self.sizes)
        min_level = self.similarity.level(
            -(-self.sizes * self.similarity.min_pct // 100)
        )
        text_idx, level_offset = expand_runs(
            np.where(self.sizes > 0, max_level - min_level + 1, 0)
        )
        level = min_level[text_idx] + level_offset
        max_differences = (
            ((1 << level) - _SPARE_FRAGMENTS) / _FRAGMENTS_PER_DIFFERENCE
        ).astype(int)
        min_shared = (1 << level) - np.minimum(
            self.similarity.tolerance(self.sizes[text_idx]), max_differences
        )

        shingles, segment_sizes = self._cut(text_idx, level)
        run_idx, fragment_idx = expand_runs(1 << level)
        fragment_ids = ((1 << level)[run_idx] + fragment_idx).astype(np.uint64)
        hashes = mix_hash(
            run_sums(shingles, sizes_to_offsets(segment_sizes)) + fragment_ids
        )
        return Signatures(
            text_idx,
            level,
            self.digests[text_idx, 1] ^ mix_hash(level),
            min_shared,
            hashes,
        )

    def segments(self) -> pa.ListArray:
        """Return each set's n-grams, grouped by fragment at ``COUNTING_LEVEL``."""
        segments = to_list_array(
            self.hashes.view(np.int64), self._segment_sizes(COUNTING_LEVEL)
        )
        return to_list_array(segments, np.full(len(self.sizes), 2**COUNTING_LEVEL))

    def parities(self) -> pa.ListArray:
        """Return a bitmap per set, with one bit per ``PARITY_LEVEL`` fragment that is 1 if the segment size is odd."""
        bits = np.packbits(self._segment_sizes(PARITY_LEVEL).astype(np.uint8) & 1)
        return to_list_array(
            bits.view(np.int64), np.full(len(self.sizes), PARITY_WORDS)
        )

    def _segment_sizes(self, level: int) -> np.ndarray:
        return self._cut(np.arange(len(self.sizes)), np.full(len(self.sizes), level))[1]

    def _cut(
        self, text_idx: np.ndarray, level: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-grams of the given texts and their segment sizes at the given levels."""
        run_idx, position = expand_runs(self.sizes[text_idx])
        shingles = self.hashes[self.bounds[text_idx][run_idx] + position]
        offsets = sizes_to_offsets(1 << level)
        segment_idx = offsets[run_idx] + (
            shingles >> (64 - level).astype(np.uint64)[run_idx]
        ).view(np.int64)
        return shingles, np.bincount(segment_idx, minlength=offsets[-1])
