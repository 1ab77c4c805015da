"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of consecutive equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def rank_in_run(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal keys."""
    index = np.arange(len(keys[0]))
    return index - np.maximum.accumulate(index * run_starts(*keys))


def iter_indices_by_position(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the flat indices of all first elements, then of all second elements, and so on.

    This vectorizes a per-sequence recurrence across all sequences. Longer sequences come first, so the active
    sequences always form a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for position, count in enumerate(active_counts):
        yield starts[:count] + position


def slices_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into contiguous slices whose ``sizes`` sum to about ``max_size``."""
    starts = lengths_to_offsets(sizes)[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_starts(starts // max_size)), len(sizes)]
        )
    ]


def slices_by_bytes(values: pa.Array, max_bytes: int) -> list[slice]:
    """Split non-null string or binary values into slices of about ``max_bytes`` to bound per-task memory use."""
    return slices_by_size(pc.binary_length(values).to_numpy(), max_bytes)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
