"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from laurelbeat.llm.arrays import in_duplicate_run, is_run_start, stable_argsort

# Suffix array sampling interval, in text positions. Other suffixes are located by LF-mapping back to a sampled one.
SAMPLE_STEP = 8


class BitVector:
    """A packed bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<i8"
        )
        popcounts = np.bitwise_count(self._words.view(np.uint64))
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self._words[positions >> 6] >> (positions & 63) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & ~(-1 << (positions & 63))
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with each level's nodes concatenated.

    Each level stably partitions the symbols by one bit, zeros first (the wavelet matrix layout of
    Claude, Navarro and Ordóñez, 2015). Starting at the least significant bit sorts the leaves by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[BitVector] = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's count before its position, plus the total count of smaller symbols in the sequence.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols >> bit & 1 == 1
            )
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array. Symbols must be positive."""

    def __init__(self, text: np.ndarray, sample_step: int = SAMPLE_STEP):
        text = np.append(text, 0)
        suffix_array = _build_suffix_array(text)
        is_sampled = suffix_array % sample_step == 0
        self._size = len(text)
        self._preceding = WaveletTree(text.astype(np.int32)[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern ``symbols[start:end]``.

        Uses backward search, stopping early for patterns whose range becomes empty. Pattern symbols must not exceed
        the largest symbol in the text.
        """
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, match_length = np.arange(len(starts)), 0
        while len(active):
            match_length += 1
            positions = ends[active] - match_length
            low, high = bounds[:, active] = self._preceding.rank(
                bounds[:, active], symbols[positions]
            )
            active = active[(low < high) & (positions > starts[active])]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of the given suffix array rows."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.rank(rows[~is_sampled])
            steps = steps + 1
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    suffix_array = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    tied_rows = np.arange(len(text))
    suffixes = np.arange(len(text))
    keys = text
    prefix_length = 1
    while len(suffixes):
        sort_order = stable_argsort(keys)
        suffixes = suffixes[sort_order]
        run_start_mask = is_run_start(keys[sort_order])
        suffix_array[tied_rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied_rows * run_start_mask)
        tied = np.flatnonzero(in_duplicate_run(run_start_mask))
        tied_rows = tied_rows[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * len(text) + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
