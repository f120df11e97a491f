"""Exact substring deduplication: use suffix arrays to remove long passages that occur more than once in the corpus.

A suffix array only finds duplicates within its own shard, so identical *windows* (substrings of the minimum length)
must be co-located. A window's *anchor* is its minimizer, the minimum hash of the k-grams it contains (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually do too.
Texts are therefore split into *pieces*, runs of windows that share an anchor, which are hash-partitioned by anchor.

Only pieces whose anchor occurs more than once are shuffled, and identical pieces are collapsed into one row with a
count. A skewed anchor, with too many distinct pieces for one shard, is salted across several shards. Each of those
forwards one copy of every distinct window, and these are split recursively with longer anchors until the anchor covers
the whole window. Anchor hashes only determine partitioning; matches are always found by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from laurelbeat.llm.arrays import (
    RaggedArray,
    list_offsets,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    row_indices,
    row_indices_at,
    concat_ranges,
    build_struct_lists,
    find_true_runs,
)
from laurelbeat.llm.documents import doc_key, let, store, remove_spans
from laurelbeat.llm.suffix_sort import (
    common_prefix_lengths,
    suffix_array,
    sliding_uint64_view,
)
from laurelbeat.llm.tasks import Columns, map_chunks
from laurelbeat.operators.joins import lookup_join
from laurelbeat.session import shuffle_partitions
from laurelbeat.sources.scratch import release

MIN_BYTES = 200

# The k-gram length for first-pass anchors: long enough that k-grams rarely repeat by chance.
ANCHOR_BYTES = 32

# Target input size of each suffix array. A single anchor contributes at most a quarter of it.
SHARD_BYTES = 256 << 10

# Windows per block when computing anchors, and the maximum number of windows per piece.
_BLOCK_WINDOWS = 1 << 15
_PIECE_WINDOWS = 1 << 10

# Odd multipliers that mix the bits of a 64-bit hash.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

_SPANS = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = "piece binary, start bigint, end bigint, data binary, copies bigint"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also occurs elsewhere in
    the input, including overlapping occurrences in the same text. All occurrences are removed, even the first, and
    matches never cross document boundaries. Spans are half-open byte ranges and may split a multi-byte character,
    which is why ``kept`` is binary.

    Null text is treated as empty. Each row is a separate document regardless of its id, so duplicate rows match each
    other.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    texts = docs.select(
        doc_key().alias("key"), coalesce("text", lit("")).cast("binary").alias("data")
    )
    slack = min_bytes - min(ANCHOR_BYTES, max(min_bytes // 2, 8))
    repeated_spans = _find_repeated_spans(
        texts.withColumn("copies", lit(1)), min_bytes, slack, shard_bytes
    )
    spans_by_doc = repeated_spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    merged_spans = store(
        map_chunks(spans_by_doc, _merged, f"spans {_SPANS}", ["key"]), "spans"
    )
    release(repeated_spans)

    spans = coalesce("spans", array().cast(_SPANS))
    return lookup_join(texts, merged_spans, "key").select(
        "key.doc_id",
        length("data").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans(col("data"), spans).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Return ``(key, start, end)`` spans covering the repeated windows in ``texts``.

    ``texts`` must have ``key``, ``data`` and ``copies`` columns. Anchor k-grams are ``slack`` bytes shorter than a window.
    """
    occurrences = _pieces_with_shared_anchors(texts, min_bytes, slack)
    pieces = occurrences.groupBy("anchor", "piece", "data").agg(
        F.sum("copies").alias("copies")
    )
    pieces = store(pieces.withColumn("size", length("data")), "pieces")
    salt_counts = pieces.groupBy("anchor").agg(
        ceil(4 * F.sum("size") / shard_bytes).alias("parts")
    )
    skewed_anchors = store(
        salt_counts.filter((col("parts") > 1) & lit(slack > 0)), "crowded"
    )
    total_bytes = pieces.agg(zeroifnull(F.sum("size"))).first()[0]
    shard_count = max(
        total_bytes // shard_bytes + 1, 4 * shuffle_partitions(texts.sparkSession)
    )
    shard_id = pmod(
        xxhash64("anchor", pmod(xxhash64("piece"), "parts")), shard_count
    ).alias("shard")
    shards = (
        lookup_join(pieces, skewed_anchors, "anchor")
        .select("piece", "data", "copies", "parts", shard_id)
        .groupBy("shard")
    )
    shard_results = store(
        shards.applyInArrow(
            lambda table: _find_shard_repeats(min_bytes, table), _MATCHES_SCHEMA
        ),
        "findings",
    )
    release(pieces, skewed_anchors)

    matches = shard_results.filter("data IS NULL").select("piece", "start", "end")
    intermediates = [occurrences, shard_results]
    forwarded = shard_results.filter("data IS NOT NULL").select(
        struct("piece", "start").alias("key"), "data", "copies"
    )
    if not forwarded.isEmpty():
        intermediates.append(
            _find_repeated_spans(forwarded, min_bytes, slack // 16, shard_bytes)
        )
        matches = matches.union(
            intermediates[-1].selectExpr(
                "key.piece", "key.start + start", "key.start + end"
            )
        )
    doc_matches = lookup_join(
        occurrences.select("key", "offset", "piece"), matches, "piece", "inner"
    )
    spans = store(
        doc_matches.selectExpr("key", "offset + start AS start", "offset + end AS end"),
        "repeats",
    )
    release(*intermediates)
    return spans


def _pieces_with_shared_anchors(
    texts: DataFrame, min_bytes: int, slack: int
) -> DataFrame:
    """Return the candidate pieces that may contain a duplicate window.

    Each row has the source text's ``key`` and ``copies``, plus ``offset``, ``size``, ``anchor``, ``data`` and the
    SHA-256 digest ``piece``.
    """
    texts = texts.select("key", "data", "copies")
    schema = f"key {texts.schema['key'].dataType.simpleString()}, offset int, size int, anchor long, weight long"
    piece_ranges = store(
        map_chunks(texts, partial(_split_into_pieces, min_bytes, slack), schema), "cuts"
    )
    shared_anchors = (
        piece_ranges.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
    )
    candidates = lookup_join(piece_ranges, shared_anchors, "anchor", "semi").groupBy(
        "key"
    )
    candidates = store(
        candidates.agg(
            sort_array(collect_set(struct("offset", "size", "anchor"))).alias("cuts")
        ),
        "wanted",
    )
    release(piece_ranges)

    def extract_pieces(data: Column) -> Column:
        return transform(
            "cuts",
            lambda piece: piece.withField(
                "data", data.substr(piece["offset"] + 1, piece["size"])
            ),
        )

    pieces = lookup_join(texts, candidates, "key", "inner").select(
        "key", "copies", inline(let(col("data"), extract_pieces))
    )
    pieces = store(pieces.withColumn("piece", unhex(sha2("data", 256))), "uses")
    release(candidates)
    return pieces


def _split_into_pieces(min_bytes: int, slack: int, chunk: pa.RecordBatch) -> Columns:
    """Split a batch of texts into pieces. ``weight`` exceeds 1 if a piece may contain a duplicate on its own."""
    texts = RaggedArray.of_bytes(chunk["data"])
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    self_repeat_flags = [np.empty(0, bool)]
    for block_start in range(0, len(texts.values) - min_bytes + 1, _BLOCK_WINDOWS):
        block = texts.values[block_start : block_start + _BLOCK_WINDOWS + min_bytes - 1]
        hashes = _widen_windows(
            sliding_uint64_view(block) * _HASH_MULTIPLIERS[0],
            8,
            min_bytes - slack,
            _combine_hashes,
        )
        min_hashes = _widen_windows(hashes, 1, slack + 1, np.minimum)
        is_start = is_run_start(min_hashes)
        is_start[
            texts.offsets[
                slice(
                    *np.searchsorted(
                        texts.offsets, [block_start, block_start + len(min_hashes)]
                    )
                )
            ]
            - block_start
        ] = True
        run_starts = np.flatnonzero(is_start)
        # Two windows in a run can be equal only if the anchor k-gram slides out while another copy remains in the window.
        anchor_repeats = np.append(
            False, (hashes[: len(min_hashes) - 1] == min_hashes[1:]) & ~is_start[1:]
        )
        starts.append(block_start + run_starts)
        anchors.append(min_hashes[run_starts])
        self_repeat_flags.append(np.logical_or.reduceat(anchor_repeats, run_starts))

    starts = np.concatenate(starts)
    rows = row_indices_at(texts.offsets, starts)
    ends = np.minimum(
        np.append(starts, len(texts.values))[1:],
        texts.offsets[rows + 1] - min_bytes + 1,
    )
    piece_counts = np.maximum(-((starts - ends) // _PIECE_WINDOWS), 0)
    run_ids = np.repeat(np.arange(len(starts)), piece_counts)
    starts = starts[run_ids] + _PIECE_WINDOWS * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    rows = rows[run_ids]
    return {
        "key": chunk["key"].take(rows),
        "offset": starts - texts.offsets[rows],
        "size": np.minimum(ends[run_ids] - starts, _PIECE_WINDOWS) + min_bytes - 1,
        "anchor": np.concatenate(anchors)[run_ids].view(np.int64),
        "weight": chunk["copies"].to_numpy()[rows]
        + np.concatenate(self_repeat_flags)[run_ids],
    }


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` elements by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 32) * _HASH_MULTIPLIERS[1] + right


def _find_shard_repeats(min_bytes: int, shard: pa.Table) -> pa.Table:
    """Find the spans covered by repeated windows in each piece of a shard.

    The distinct windows of salted anchors are also returned, as rows with non-null ``data``, for the next pass.
    Identical windows are adjacent in the suffix array and share a group id.
    """
    pieces = RaggedArray.of_bytes(shard["data"].combine_chunks())
    suffix_order = suffix_array(pieces.values, min_bytes)
    group_ids = np.empty_like(suffix_order)
    group_ids[suffix_order] = np.cumsum(
        common_prefix_lengths(pieces.values, suffix_order, min_bytes) < min_bytes
    )

    # Weight each suffix by its piece's copy count, ignoring suffixes whose window extends past the end of the piece.
    rows = row_indices(pieces.offsets)
    in_bounds = np.arange(len(rows)) + min_bytes <= pieces.offsets[1:][rows]
    is_repeated = (
        in_bounds
        & (np.bincount(group_ids, shard["copies"].to_numpy()[rows] * in_bounds) > 1)[
            group_ids
        ]
    )
    salted_positions = np.flatnonzero(
        in_bounds & shard["parts"].is_valid().to_numpy()[rows]
    )
    is_first = np.zeros(len(rows), bool)
    is_first[
        salted_positions[np.unique(group_ids[salted_positions], return_index=True)[1]]
    ] = True

    def build_spans(window_mask: np.ndarray, copies: int | None = None) -> pa.Table:
        starts, ends = find_true_runs(window_mask)
        sizes = ends - 1 - starts + min_bytes
        offsets = starts - pieces.offsets[rows[starts]]
        data = pa.nulls(len(starts), pa.binary())
        if copies:
            data = (
                RaggedArray(
                    pieces.values[concat_ranges(starts, sizes)],
                    lengths_to_offsets(sizes),
                )
                .to_bytes()
                .cast(pa.binary())
            )
        columns = {
            "piece": shard["piece"].take(rows[starts]),
            "start": offsets,
            "end": offsets + sizes,
            "data": data,
        }
        return pa.table({**columns, "copies": np.full(len(starts), copies or 0)})

    return pa.concat_tables(
        [
            build_spans(is_repeated),
            build_spans(is_first & is_repeated, 2),
            build_spans(is_first & ~is_repeated, 1),
        ]
    )


def _merged(chunk: pa.RecordBatch) -> Columns:
    spans = chunk["spans"].flatten()
    row_bases = np.arange(len(chunk) + 1) << 32
    shift = row_bases[row_indices(list_offsets(chunk["spans"]))]
    starts, ends = merge_spans(
        shift + spans.field("start").to_numpy(), shift + spans.field("end").to_numpy()
    )
    return {
        "spans": build_struct_lists(
            np.searchsorted(starts, row_bases),
            start=starts % (1 << 32),
            end=ends % (1 << 32),
        )
    }
