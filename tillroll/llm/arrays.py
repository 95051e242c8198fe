"""NumPy helpers, mostly for hashing and for ragged arrays (flat arrays split into contiguous runs)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given the run sizes."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run, returning 0 for empty runs. Sums of unsigned hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.int64 if values.dtype == bool else values.dtype
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def distinct_indices_per_owner(hashes: np.ndarray, owner_ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct (hash, owner id) pair."""
    keys = hashes ^ mix_hash(owner_ids)
    order = np.argsort(keys)
    return order[is_run_start(keys[order])]


def is_duplicated(hashes: np.ndarray, owner_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose (hash, owner id) pair occurs more than once."""
    keys = hashes ^ mix_hash(owner_ids)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~is_run_start(keys[order]))
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_idx]] = mask[order[duplicate_idx - 1]] = True
    return mask


def concat_in_batches(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive chunks into batches of approximately ``batch_size`` rows."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk)
        if n_rows >= batch_size:
            yield np.concatenate(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def ranges_to_list_array(
    values: np.ndarray | pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array with one list per range of ``values``. Ranges may overlap."""
    run_idx, positions = expand_runs(sizes)
    return to_list_array(values.take(starts[run_idx] + positions), sizes)
