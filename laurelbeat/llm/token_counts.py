"""Per-field and per-section token counts that add up to the document total.

Encoding sections separately would miscount because tokens can cross section boundaries. Instead, each document is
encoded once, each token is mapped to its character span, and the token spans are interval-joined to the section spans.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import cached_property, partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    regexp_extract_all,
    transform,
)
from tiktoken import Encoding

from laurelbeat.llm.arrays import (
    RaggedArray,
    list_offsets,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    build_struct_lists,
)
from laurelbeat.llm.documents import read_tokenizer_file
from laurelbeat.llm.tasks import Columns, WorkerSingleton, map_chunks

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE vocabularies like the default one.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

AttributionRule = Literal["most", "first", "last"]

_COUNTS_SCHEMA = """
    n_tokens bigint, n_crossing bigint, n_between bigint, sections array<struct<start: int, end: int, n_tokens: int>>
"""


def split_sentences(text: Column) -> Column:
    """Split text into an array of sentences and lines, each keeping its trailing whitespace."""
    return regexp_extract_all(
        text, lit(r"(?s)(?=.)(?:[^.!?\n]++|[.!?](?!\s))*+(?:[.!?]?\s++)?"), 0
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    separator: str = "",
    rule: AttributionRule = "most",
    ranks_path: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``sections``, with a character span and ``n_tokens`` per section.

    The document is the string array ``sections`` joined by ``separator``. A token that overlaps one section is
    attributed to it. Tokens that overlap several are counted in ``n_crossing`` and attributed by ``rule``: to the
    ``first`` section, the ``last``, or the one with ``most`` of their characters (the first on a tie). Tokens entirely
    within separators are counted in ``n_between`` and attributed to no section. A token that contains only some of a
    character's bytes still covers that character.

    The vocabulary is a tiktoken rank file, by default :data:`DEFAULT_RANKS` in ``TOKENIZER_DIR``. A null section is
    treated as empty, and a null array has no sections. Each row is counted independently, regardless of its id.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}.")
    encoder = WorkerSingleton(
        docs.sparkSession,
        _SpanEncoder,
        read_tokenizer_file(ranks_path, DEFAULT_RANKS),
        split_pattern,
    )
    rows = docs.select(
        "doc_id",
        transform(sections, lambda section: make_valid_utf8(section)).alias("sections"),
    )
    return map_chunks(
        rows,
        partial(_attribute_tokens, encoder, separator, rule),
        _COUNTS_SCHEMA,
        ["doc_id"],
    )


def count_field_tokens(
    docs: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = "most",
    ranks_path: str | None = None,
) -> DataFrame:
    """Run :func:`count_section_tokens` on multi-column documents, returning ``field_tokens`` keyed by column name."""
    counts = count_section_tokens(
        docs, array(*fields).cast("array<string>"), separator, rule, ranks_path
    )
    counts_by_field = map_from_arrays(lit(list(fields)), col("sections.n_tokens"))
    return counts.withColumn("field_tokens", counts_by_field).drop("sections")


class _SpanEncoder:
    """Byte-level BPE encoder that computes token spans from the number of characters starting in each token."""

    def __init__(self, rank_file: bytes, split_pattern: str):
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._pattern = split_pattern
        self._encoding = Encoding(
            "texts",
            pat_str=split_pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        self._begun, self._continues = np.zeros(
            (2, max(self._ranks.values()) + 1), np.int16
        )
        for token, rank in self._ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._begun[rank], self._continues[rank] = is_continuation.count(
                False
            ), any(is_continuation[:1])

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end character positions in the concatenated texts, and each text's token offset."""
        encoded = [self._encode(text) for text in texts]
        token_ids = RaggedArray(
            np.concatenate(encoded), lengths_to_offsets([len(row) for row in encoded])
        )
        char_offsets = lengths_to_offsets(self._begun[token_ids.values])
        return (
            char_offsets[:-1] - self._continues[token_ids.values],
            char_offsets[1:],
            token_ids.offsets,
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on a run of a million whitespace characters.
            parts = regex.findall(self._pattern, text)
            return np.concatenate(
                [
                    self._unsplit.encode_to_numpy(part, disallowed_special=())
                    for part in parts
                ]
            )

    @cached_property
    def _unsplit(self) -> Encoding:
        return Encoding(
            "parts", pat_str=r"[\s\S]+", mergeable_ranks=self._ranks, special_tokens={}
        )


def _attribute_tokens(
    encoder: WorkerSingleton[_SpanEncoder],
    separator: str,
    rule: AttributionRule,
    chunk: pa.RecordBatch,
) -> Columns:
    offsets = list_offsets(chunk["sections"])
    sections = chunk["sections"].flatten().fill_null("")
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, sections), pa.scalar(separator, sections.type)
    )
    token_starts, token_ends, token_offsets = encoder.get().spans(texts.to_pylist())

    doc_indices = row_indices(offsets)
    lengths = pc.utf8_length(sections).to_numpy()
    char_offsets = lengths_to_offsets(lengths + len(separator))
    starts = char_offsets[:-1] - char_offsets[offsets[doc_indices]]
    non_empty = np.flatnonzero(lengths)
    chunk_starts = (
        starts + lengths_to_offsets(pc.utf8_length(texts).to_numpy())[doc_indices]
    )[non_empty]
    assignments, overlap_counts = _interval_join(
        token_starts, token_ends, chunk_starts, chunk_starts + lengths[non_empty], rule
    )
    token_counts = np.bincount(
        non_empty[assignments[overlap_counts > 0]], minlength=len(sections)
    )
    return {
        "n_tokens": np.diff(token_offsets),
        "n_crossing": row_sums(overlap_counts > 1, token_offsets),
        "n_between": row_sums(overlap_counts == 0, token_offsets),
        "sections": build_struct_lists(
            offsets, start=starts, end=starts + lengths, n_tokens=token_counts
        ),
    }


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AttributionRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned section and how many sections it overlaps. Sections must be disjoint and sorted."""
    assignments = np.searchsorted(ends, token_starts, "right")
    overlap_counts = np.searchsorted(starts, token_ends, "left") - assignments
    crossing = np.flatnonzero(overlap_counts > 1)
    if rule == "last":
        assignments[crossing] += overlap_counts[crossing] - 1
    elif rule == "most":
        tokens = np.repeat(crossing, overlap_counts[crossing])
        sections = concat_ranges(assignments[crossing], overlap_counts[crossing])
        overlap_lengths = np.minimum(token_ends[tokens], ends[sections]) - np.maximum(
            token_starts[tokens], starts[sections]
        )
        assignments[crossing] = sections[
            np.lexsort((-overlap_lengths, tokens))[
                lengths_to_offsets(overlap_counts[crossing])[:-1]
            ]
        ]
    return assignments, overlap_counts
