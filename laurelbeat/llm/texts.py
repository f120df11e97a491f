"""Utilities for representing a chunk of texts as flat arrays of bytes, code points and words."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laurelbeat.llm.arrays import RaggedArray, lengths_to_offsets, find_true_runs

LINE_FEED, SPACE = b"\n "


@dataclass(frozen=True)
class Words:
    """Words in a chunk of texts. ``starts`` and ``ends`` index the texts' values; ``offsets`` indexes the words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    spellings: RaggedArray

    @classmethod
    def of(cls, texts: RaggedArray, word_mask: np.ndarray) -> Words:
        """Extract words as maximal runs of True in ``word_mask``, which must be False at each text's last value."""
        starts, ends = find_true_runs(word_mask)
        words = RaggedArray(texts.values[word_mask], lengths_to_offsets(ends - starts))
        return cls(starts, ends, np.searchsorted(starts, texts.offsets), words)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes plus a line feed, so no word or line spans texts. Nulls are treated as empty."""
    return RaggedArray.of_bytes(texts).framed(after=[LINE_FEED])


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the code points of each text, which must be valid UTF-8. Nulls are treated as empty."""
    utf32 = str(RaggedArray.of_bytes(texts).values.data, "utf-8").encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy()),
    )


def ascii_lower(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return RaggedArray(
        texts.values | _between(texts.values, b"AZ") * np.uint8(0x20), texts.offsets
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | _between(data, b"\t\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the digits, ASCII letters and non-ASCII bytes. The input must already be lowercased."""
    return _between(data, b"az") | _between(data, b"09") | (data >= 0x80)


@cache
def unicode_categories() -> np.ndarray:
    """Return the Unicode general category of every code point, such as ``Lu``."""
    return np.array(
        [
            unicodedata.category(chr(code_point))
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _between(data: np.ndarray, bounds: bytes) -> np.ndarray:
    return (data >= bounds[0]) & (data <= bounds[1])
