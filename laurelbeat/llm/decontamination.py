"""Detect and remove benchmark contamination in training documents.

Each task builds a word-level FM-index over one shard of its documents at a time and searches it for all benchmark
n-grams. The documents are never shuffled. The benchmark is broadcast in blocks of bounded size, with one pass over
the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from laurelbeat.llm.arrays import (
    RaggedArray,
    list_offsets,
    merge_spans,
    lengths_to_offsets,
    row_indices,
    row_indices_at,
    concat_ranges,
    row_sums,
    build_struct_lists,
)
from laurelbeat.llm.documents import restore_documents, set_aside, store, remove_spans
from laurelbeat.llm.fm_index import FMIndex
from laurelbeat.llm.tasks import Columns, WorkerSingleton, map_chunks
from laurelbeat.llm.texts import Words, ascii_lower, is_alphanumeric, text_bytes
from laurelbeat.sources.scratch import release

WINDOW_WORDS = 10

# Target size of a broadcast block of benchmark items. A block can exceed it by at most one item.
BLOCK_BYTES = 16 << 20

_SPANS = "array<struct<first_word: int, end_word: int, start: int, end: int>>"

# Sentinel appended to every document in a shard's indexed text. Word symbols start above this value.
_DOCUMENT_END = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, contaminated word count ``n_hit``, merged ``spans`` and ``item_ids``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. ``benchmark`` has the columns
    ``item_id`` and ``text``. Each item is split into sliding windows of ``window_words`` words; a shorter item is a
    single window. A document word is contaminated if it falls within a window match. Each span is a maximal run of
    contaminated words, as half-open word indices and byte offsets. The matched item ids are sorted, distinct strings.

    Null or empty text has no words. Rows are processed independently, regardless of their ids. Items that share an id
    count as one, and an item with a null id still matches but is omitted from ``item_ids``.
    """
    result_df = _with_contamination(
        docs.select("doc_id", "text"), ["doc_id"], benchmark, window_words, block_bytes
    )
    return result_df.select("doc_id", "n_words", "n_hit", "spans", "item_ids")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` and drop fully contaminated documents."""
    df = _with_contamination(
        set_aside(docs).drop("doc_key"),
        ["text", "others"],
        benchmark,
        window_words,
        block_bytes,
    )
    has_hits = col("n_hit") > 0
    clean_text = remove_spans(col("text").cast("binary"), col("spans")).cast("string")
    return restore_documents(
        df.filter(~has_hits | (col("n_hit") < col("n_words"))).withColumn(
            "text", clean_text
        ),
        docs,
        has_hits,
    )


class _BenchmarkWindows:
    """A block's windows: ``starts`` and ``ends`` index the word ``codes``; ``items`` maps each window to its item."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        self.item_ids = [item_id for item_id, _ in items]
        words = _words(text_bytes(pa.array([text for _, text in items], pa.binary())))
        self.codes, vocabulary = words.spellings.distinct()
        self.vocabulary = vocabulary.to_bytes()

        word_counts = np.diff(words.offsets)
        window_sizes = np.minimum(word_counts, window_words)
        window_counts = np.where(word_counts > 0, word_counts - window_sizes + 1, 0)
        self.items = row_indices(lengths_to_offsets(window_counts))
        self.starts = concat_ranges(words.offsets[:-1], window_counts)
        self.ends = self.starts + window_sizes[self.items]


def _with_contamination(
    df: DataFrame,
    keep_columns: list[str],
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Search for each benchmark block in turn, accumulating spans and item ids across passes."""
    input_cols = df.columns
    df = df.withColumns(
        {"spans": array().cast(_SPANS), "item_ids": array().cast("array<string>")}
    )
    schema = f"n_words bigint, n_hit bigint, spans {_SPANS}, item_ids array<string>"

    def search_block(
        block: list[tuple[str | None, bytes]], columns: list[str]
    ) -> DataFrame:
        windows = WorkerSingleton(
            df.sparkSession, _BenchmarkWindows, block, window_words
        )
        return map_chunks(
            df.select(*input_cols, "spans", "item_ids"),
            partial(_search_shard, windows),
            schema,
            columns,
        )

    blocks = _blocks(benchmark, block_bytes)
    block = next(blocks)
    for next_block in blocks:
        previous_df, df, block = (
            df,
            store(search_block(block, input_cols), "leaks"),
            next_block,
        )
        release(previous_df)
    return search_block(block, keep_columns)


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the benchmark items in blocks of about ``block_bytes``. Always yields at least one block."""
    items = benchmark.filter("text != ''").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(item_id or "") + len(text)
    yield block


def _words(texts: RaggedArray) -> Words:
    lowercased = ascii_lower(texts)
    return Words.of(lowercased, is_alphanumeric(lowercased.values))


def _search_shard(
    block: WorkerSingleton[_BenchmarkWindows], shard: pa.RecordBatch
) -> Columns:
    windows = block.get()
    texts = text_bytes(shard["text"])
    words = _words(texts)
    codes, vocabulary = words.spellings.distinct()
    symbols = RaggedArray(codes + _DOCUMENT_END + 1, words.offsets).framed(
        after=[_DOCUMENT_END]
    )
    occurrences, lengths, phrase_items = _find_occurrences(
        FMIndex(symbols.values), vocabulary.to_bytes(), windows
    )
    phrase_ids = row_indices(occurrences.offsets)

    previous_spans = shard["spans"].flatten()
    doc_starts = symbols.offsets[row_indices(list_offsets(shard["spans"]))]
    starts, ends = merge_spans(
        np.append(
            occurrences.values,
            doc_starts + previous_spans.field("first_word").to_numpy(),
        ),
        np.append(
            occurrences.values + lengths[phrase_ids],
            doc_starts + previous_spans.field("end_word").to_numpy(),
        ),
    )
    span_offsets = np.searchsorted(starts, symbols.offsets)
    span_rows = row_indices(span_offsets)
    spans = build_struct_lists(
        span_offsets,
        first_word=starts - symbols.offsets[span_rows],
        end_word=ends - symbols.offsets[span_rows],
        start=words.starts[starts - span_rows] - texts.offsets[span_rows],
        end=words.ends[ends - span_rows - 1] - texts.offsets[span_rows],
    )

    item_ids = shard["item_ids"].to_pylist()
    hits = pa.table(
        {
            "row": row_indices_at(symbols.offsets, occurrences.values),
            "phrase": phrase_ids,
        }
    )
    for hit in (
        hits.group_by("row", use_threads=False)
        .aggregate([("phrase", "distinct")])
        .to_pylist()
    ):
        matched_ids = {
            windows.item_ids[item]
            for item in np.unique(phrase_items.take(hit["phrase_distinct"]).values)
        }
        item_ids[hit["row"]] = sorted(matched_ids.union(item_ids[hit["row"]]) - {None})
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": row_sums(ends - starts, span_offsets),
        "spans": spans,
        "item_ids": item_ids,
    }


def _find_occurrences(
    index: FMIndex, vocabulary: pa.Array, windows: _BenchmarkWindows
) -> tuple[RaggedArray, np.ndarray, RaggedArray]:
    """Return the positions, length and source items of each distinct benchmark phrase found in the shard."""
    codes = (
        pc.index_in(windows.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[windows.codes]
    )
    oov_prefix_sums = lengths_to_offsets(codes < 0)
    candidates = np.flatnonzero(
        oov_prefix_sums[windows.starts] == oov_prefix_sums[windows.ends]
    )
    starts = windows.starts[candidates]
    ends = windows.ends[candidates]
    first_rows, counts = index.search(codes + _DOCUMENT_END + 1, starts, ends)

    matches = np.stack([first_rows, counts, ends - starts])[:, counts > 0]
    (first_rows, hit_counts, lengths), phrase_ids, window_counts = np.unique(
        matches, axis=1, return_inverse=True, return_counts=True
    )
    positions = RaggedArray(
        index.locate(concat_ranges(first_rows, hit_counts)),
        lengths_to_offsets(hit_counts),
    )
    return (
        positions,
        lengths,
        RaggedArray(
            windows.items[candidates[counts > 0]][np.argsort(phrase_ids)],
            lengths_to_offsets(window_counts),
        ),
    )
