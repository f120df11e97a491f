"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), sorted up to the minimum repeat length.

The text is treated as zero-padded. Suffixes that share their first ``depth`` bytes may appear in any order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from laurelbeat.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    stable_argsort,
)

_BYTE_VALUES = 256


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all non-empty suffixes in sorted order.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They fill the tails of their
    first-byte buckets. The remaining L-type suffixes are placed by induced sorting: each sorts after its successor, so
    a left-to-right scan reaches the successor first and can put the suffix in the next free slot of its own bucket.
    """
    run_start_mask = is_run_start(text)
    run_starts = np.flatnonzero(run_start_mask)
    run_ids = np.cumsum(run_start_mask) - 1
    run_bytes = text[run_starts]
    s_suffixes = np.flatnonzero(
        np.append(run_bytes[:-1] < run_bytes[1:], False)[run_ids]
    )
    s_suffixes = s_suffixes[_argsort_suffixes(text, s_suffixes, depth)]

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=_BYTE_VALUES))
    s_counts = np.bincount(text[s_suffixes], minlength=_BYTE_VALUES)
    order = np.empty(len(text), np.int64)
    bucket_heads = bucket_offsets[:-1].copy()
    order[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    def induce(suffixes: np.ndarray) -> None:
        first_bytes = text[suffixes]
        counts = np.bincount(first_bytes, minlength=_BYTE_VALUES)
        order[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(text) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Induce all runs of this byte in one vectorized step instead of scanning back through them byte by byte.
        run_ends = order[bucket_offsets[byte] : bucket_heads[byte]]
        steps_back = run_ends - run_starts[run_ids[run_ends]]
        steps = concat_ranges(np.ones_like(steps_back), steps_back)
        induce((np.repeat(run_ends, steps_back) - steps)[stable_argsort(steps)])

        predecessors = order[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        induce(predecessors[(predecessors >= 0) & (text[predecessors] > byte)])
    return order


def common_prefix_lengths(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with the previous one, capped at ``depth``; 0 for the first."""
    words = sliding_uint64_view(_zero_pad(text, depth + 8))
    lcp = np.zeros(len(order), np.int64)
    active_indices = np.arange(1, len(order))
    left, right = order[:-1], order[1:]
    for offset in range(0, depth, 8):
        diff_bits = words[offset:][left] ^ words[offset:][right]
        lcp[active_indices] = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        ).astype(np.int64)
        matches = np.flatnonzero(diff_bits == 0)
        active_indices = active_indices[matches]
        left = left[matches]
        right = right[matches]
    return np.minimum(lcp, depth)


def sliding_uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))


def _argsort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    prefixes = sliding_window_view(_zero_pad(text, depth), depth)[starts]
    strings = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes.ravel())]
    )
    return pc.array_sort_indices(strings).to_numpy().view(np.int64)


def _zero_pad(text: np.ndarray, pad_width: int) -> np.ndarray:
    return np.append(text, np.zeros(pad_width, np.uint8))
