"""NumPy helpers for variable-length sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Build from a numeric Arrow list array. Nulls become empty rows."""
        return cls(lists.flatten().to_numpy(), list_offsets(lists))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        """Build from Python sequences of integers."""
        return cls.of_lists(pa.array(rows, pa.list_(pa.from_numpy_dtype(dtype))))

    @classmethod
    def chained(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate one or more ragged arrays, keeping their rows in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index. Indices may repeat."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Merge each group of consecutive rows into one row; ``group_offsets`` holds the boundaries as row indices."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def framed(
        self, before: Sequence[int] = (), after: Sequence[int] = ()
    ) -> RaggedArray:
        """Prepend ``before`` and append ``after`` to every row."""
        positions = np.stack([self.offsets[:-1], self.offsets[1:]], 1).repeat(
            [len(before), len(after)], 1
        )
        values = np.insert(
            self.values, positions.ravel(), np.tile([*before, *after], len(positions))
        )
        return RaggedArray(
            values, self.offsets + positions.shape[1] * np.arange(len(self.offsets))
        )

    def distinct(self) -> tuple[np.ndarray, RaggedArray]:
        """Dictionary-encode the rows, returning a code per row and the distinct rows that the codes index."""
        encoded = self.to_bytes().dictionary_encode()
        rows = RaggedArray.of_bytes(encoded.dictionary)
        codes = encoded.indices.to_numpy().astype(np.int64)
        return codes, RaggedArray(
            rows.values.view(self.values.dtype), rows.offsets // self.values.itemsize
        )

    def to_bytes(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self.offsets) - 1,
            [None, *map(pa.py_buffer, buffers)],
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of Arrow lists within their flattened values."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build Arrow lists of structs from one flat array per field."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each of the given positions in the flat array."""
    return np.searchsorted(offsets, positions, "right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value of each run of equal values."""
    run_start_mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=run_start_mask[1:])
    return run_start_mask


def in_duplicate_run(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask marking values in runs longer than one, given the output of :func:`is_run_start`."""
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative int64 keys; several times faster if key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
