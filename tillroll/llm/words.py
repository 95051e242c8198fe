"""Vectorized tokenization and shingling of text batches, operating on UTF-8 bytes with no per-word loop."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix_hash,
    run_sums,
    expand_runs,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for `TextBuffer.mask` that flags the bytes matching a regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LOWER_CASE = bytes(range(256)).lower()

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Every byte is hashed, regardless of span length."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix_hash(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    run_indices, block_indices = expand_runs(n_extra_blocks)
    spans = long_spans[run_indices]
    offsets = 8 * block_indices + 8
    blocks = (
        uint64_view[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_spans] += run_sums(
        mix_hash(blocks ^ mix_hash(offsets)), sizes_to_offsets(n_extra_blocks)
    )
    return hashes


class TextBuffer:
    """Non-null texts concatenated in ``data``, each terminated by a newline. ``bounds`` holds their byte offsets."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        self.bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = terminated.buffers()[2][: self.bounds[-1]].to_pybytes()

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def mask(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(table), bool)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a `byte_class`."""
        return np.diff(np.searchsorted(np.flatnonzero(self.mask(table)), self.bounds))

    def words(self, table: bytes, translation: bytes | None = None) -> "Words":
        """Tokenize into maximal runs of bytes in a `byte_class`, normalized with the ``translation`` table."""
        return Words(self, self.mask(table), translation)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        starts, ends: Byte offsets of each word in ``data``.
        counts, bounds: Each text's word count and the index of its first word.
        text_of: Index of the text containing each word.
    """

    def __init__(
        self, texts: TextBuffer, word_mask: np.ndarray, translation: bytes | None = None
    ):
        self.data = texts.data.translate(translation)
        self._inside = word_mask
        self.starts, self.ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self._hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = hash_spans(self.data, self.starts, self.ends)
        return self._hashes

    def strings(self) -> pa.StringArray:
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        offsets = sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every shingle of ``size`` words. Shingles never span texts."""
        count = max(len(self) - size + 1, 0)
        combined = self.hashes[:count].copy()
        for offset in range(1, size):
            combined *= GOLDEN_RATIO_64
            combined += self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(self.text_of[:count] == self.text_of[size - 1 :])
        return start_indices, mix_hash(combined[start_indices])

    def phrases(self, start_indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash the shingles with the given start indices and sizes, using the same hash as `shingles`."""
        combined = self.hashes[start_indices]
        for offset in range(1, sizes.max(initial=0)):
            active = np.flatnonzero(sizes > offset)
            combined[active] = (
                combined[active] * GOLDEN_RATIO_64
                + self.hashes[start_indices[active] + offset]
            )
        return mix_hash(combined)
