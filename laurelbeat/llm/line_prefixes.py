"""Candidate generation for near-duplicate lines, using the PPJoin filters (Xiao, Wang, Lin and Yu, 2008).

Each line's tokens are sorted by ascending frequency. Similar lines must share one of their first few tokens, so only
that *prefix* is indexed. Postings are joined on token and kept if the line *lengths*, token *positions* and parity
bitmaps (Sandes, Teodoro and Melo, 2020) all allow sufficient overlap.

Tokens are 32-bit word hashes. A collision across lines can only add a candidate. A collision within a line undercounts
its words, so all filters tolerate one collision per line plus one per 1,024 tokens. For a 50-word line, the probability
of exceeding that margin is below 1e-13.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    least,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from laurelbeat.llm.documents import store
from laurelbeat.session import shuffle_partitions

# Bounds on the number of cells in the token frequency sketch, which is sent to every task at eight bytes per cell.
# Hash collisions overestimate token frequencies, which affects performance but never correctness.
RARITY_CELLS = 1 << 21
_LEAST_CELLS = 1 << 15

# Target tokens per sketch cell, overall and per task. Task size scales with the sketch, as each emits a row per cell.
_TOKENS_PER_CELL = 2048
_TOKENS_PER_CELL_AND_TASK = 256

# A token is a hot key (``crowded``) if the number of lines containing it exceeds this fraction of one task's tokens.
_CROWDED_SHARE = 1 / 16

# For every this many tokens in a line, extend its prefix by one and require one more shared posting (Wang, Li and
# Feng, 2012). Very long lines always share some rare word by chance, but not several.
TOKENS_PER_EXTRA_POSTING = 128

# One 64-bit bitmap is not selective above this many tokens, so longer lines get a second for just the negative tokens.
WIDE_LINE_TOKENS = 80

# Bit width of the sizes in shuffled postings. Larger sizes are clamped, which only lets more postings pass the filters.
_SIZE_BITS = 15
_LARGEST_SIZE = (1 << _SIZE_BITS) - 1

# Cap on the bitmap filter's similarity threshold. At this value, all lines of the maximum size pass.
_STRICTEST_FOR_BITMAPS = Fraction(99, 100)

# Epsilon added to a floating-point ratio so that rounding never rejects a pair exactly at the threshold.
_ROUNDING_MARGIN = 1e-9


class Posting(NamedTuple):
    """A prefix ``token`` of a ``line``, with the ``largest`` match size the length and positional filters allow."""

    token: Column
    line: Column
    size: Column
    largest: Column
    bitmap: Column
    half_bitmap: Column

    @classmethod
    def named(cls, prefix: str = "") -> Posting:
        """Build a posting from the columns with the given name prefix."""
        return cls(*(col(prefix + name) for name in cls._fields))

    def may_match(self, other: Posting, threshold: Fraction) -> Column:
        """Check whether two postings come from different lines and pass the length, positional and bitmap filters.

        Each differing bit implies a token that is in only one of the lines. The bitmap filter prunes nearly every
        pair, so it runs first, and uses floating point to avoid Spark's overflow checks.
        """
        capped_threshold = min(threshold, _STRICTEST_FOR_BITMAPS)
        max_distance = (self.size.cast("double") + other.size) * (
            float((1 - capped_threshold) / (1 + capped_threshold)) + _ROUNDING_MARGIN
        )
        full_xor = self.bitmap.bitwiseXOR(other.bitmap)
        half_xor = self.half_bitmap.bitwiseXOR(other.half_bitmap)
        size_filter = (self.largest >= other.size) & (other.largest >= self.size)
        half_bitmap_filter = coalesce(
            bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor))
            <= max_distance,
            lit(True),
        )
        return (
            (bit_count(full_xor) <= max_distance)
            & size_filter
            & (self.line != other.line)
            & half_bitmap_filter
        )


class Candidates(NamedTuple):
    """The materialized ``lines``, keyed by ``line``, and their candidate ``postings``.

    ``postings`` has the :class:`Posting` columns plus a ``crowded`` flag that marks hot tokens.
    """

    lines: DataFrame
    postings: DataFrame


@dataclass(frozen=True)
class TokenFrequencySketch:
    """Sizing parameters for the token frequency sketch. A cell's frequency *level* is ``2 * log2(count)``."""

    tokens: int
    cells: int
    tasks: int
    crowded_above_level: int

    @classmethod
    def of(cls, lines: DataFrame) -> TokenFrequencySketch:
        """Size the sketch from the total token count of ``lines``."""
        spark = lines.sparkSession
        n_tokens = lines.agg(F.sum("n_tokens")).first()[0] or 1
        n_cells = min(
            max(1 << (n_tokens // _TOKENS_PER_CELL).bit_length(), _LEAST_CELLS),
            RARITY_CELLS,
        )
        n_tasks = max(
            n_tokens // (n_cells * _TOKENS_PER_CELL_AND_TASK),
            spark.sparkContext.defaultParallelism,
        )
        hot_key_threshold = max(
            _CROWDED_SHARE * n_tokens / shuffle_partitions(spark), 2
        )
        return cls(n_tokens, n_cells, n_tasks, int(2 * math.log2(hot_key_threshold)))


def find_candidates(distinct_lines: DataFrame, threshold: Fraction) -> Candidates:
    """Find near-duplicate candidates by line ``content``, preserving the other columns."""
    lines = store(_tokenize_lines(distinct_lines), "lines")
    return Candidates(lines, _filter_candidate_postings(lines, threshold))


def split_words(line: Column) -> Column:
    """Split a line into lowercased words. The result may contain empty strings.

    Splits on a literal space where possible, which is much faster in Java than splitting on a character class.
    """
    has_other_whitespace = reduce(or_, map(line.contains, "\t\v\f\r"))
    return split(lower(line), when(has_other_whitespace, r"\s").otherwise(" "))


def floor_multiply(count: Column, factor: Fraction) -> Column:
    """Compute ``floor(count * factor)`` in integers, so rounding never drops a pair exactly at the threshold."""
    return call_function(
        "div", count.cast("bigint") * factor.numerator, lit(factor.denominator)
    )


def extra_prefix_length(size: Column) -> Column:
    """Return the number of tokens by which a line's prefix exceeds the minimum prefix length."""
    return floor_multiply(size, Fraction(1, TOKENS_PER_EXTRA_POSTING))


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Assign each row a ``line`` ID, and replace ``content`` with its distinct ``tokens`` and their bitmaps."""
    hashes = transform(split_words(col("content")), lambda word: F.hash(word))
    tokenized = lines.withColumn(
        "tokens", array_except(hashes, array(F.hash(lit(""))))
    ).drop("content")
    half_bitmap = _parity_bitmap(F.filter("tokens", lambda token: token < 0))
    return tokenized.withColumns(
        {
            "line": monotonically_increasing_id(),
            "n_tokens": F.size("tokens").cast("bigint"),
            "bitmap": _parity_bitmap(col("tokens")),
            "half_bitmap": when(F.size("tokens") > WIDE_LINE_TOKENS, half_bitmap),
        }
    )


def _filter_candidate_postings(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the postings of materialized ``lines`` that may match another, using a semi join to avoid emitting pairs.

    Hot (``crowded``) tokens would skew the join, so their keys are salted with the line ID. Each of their postings
    matches itself and is always kept.
    """
    packed = _build_packed_postings(lines, TokenFrequencySketch.of(lines), threshold)
    (left, left_is_hot), (right, right_is_hot) = _unpack_posting(
        "own"
    ), _unpack_posting("other")

    def build_join_key(posting: Posting, is_hot: Column) -> Column:
        salted_key = shiftrightunsigned(xxhash64(posting.token, posting.line), 32)
        return when(is_hot, salted_key).otherwise(posting.token)

    keys_match = build_join_key(left, left_is_hot) == build_join_key(
        right, right_is_hot
    )
    join_condition = keys_match & (left.may_match(right, threshold) | left_is_hot)
    candidates = packed.alias("own").join(
        packed.alias("other").hint("merge"), join_condition, "semi"
    )
    return candidates.select(*left, left_is_hot).toDF(*Posting._fields, "crowded")


def _parity_bitmap(tokens: Column) -> Column:
    return aggregate(
        tokens,
        lit(0).cast("bigint"),
        lambda bitmap, token: bitmap.bitwiseXOR(_bit_mask(token)),
    )


def _frequency_levels(lines: DataFrame, sketch: TokenFrequencySketch) -> Column:
    """Return an array of each sketch cell's frequency level, shifted left past the 32 token bits."""
    tokens = (
        lines.select("tokens")
        .coalesce(sketch.tasks)
        .select(explode("tokens").alias("token"))
    )
    # Aggregate before the union, which would otherwise break whole-stage codegen and materialize a row per token.
    observed_counts = tokens.groupBy(
        col("token").bitwiseAND(sketch.cells - 1).alias("cell")
    ).count()
    all_cells = lines.sparkSession.range(sketch.cells, numPartitions=1).select(
        col("id").cast("int"), lit(1)
    )
    cell_counts = (
        observed_counts.union(all_cells)
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    entries = sort_array(
        collect_list(shiftleft("cell", 8) + (2 * log2("count")).cast("bigint"))
    )
    levels = transform(entries, lambda entry: shiftleft(entry.bitwiseAND(255), 32))
    return store(cell_counts.agg(levels.alias("levels")), "rarity").scalar()


def _with_prefixes(
    lines: DataFrame, sketch: TokenFrequencySketch, threshold: Fraction
) -> DataFrame:
    """Add each line's ``size`` and ``prefix``. Prefix tokens include their frequency level so the rarest sort first."""

    def add_frequency_level(token: Column) -> Column:
        # Spark sorts an array much faster if its elements are non-nullable.
        return coalesce(
            col("levels")[token.bitwiseAND(sketch.cells - 1)] + token, lit(0)
        )

    size = _add_collision_margin(col("n_tokens"))
    prefix_length = floor_multiply(size, 1 - threshold) + 1 + extra_prefix_length(size)
    prefix = F.slice(
        sort_array(transform("tokens", add_frequency_level)),
        1,
        prefix_length.cast("int"),
    )
    return lines.withColumn("levels", _frequency_levels(lines, sketch)).withColumns(
        {"size": size, "prefix": prefix}
    )


def _build_packed_postings(
    lines: DataFrame, sketch: TokenFrequencySketch, threshold: Fraction
) -> DataFrame:
    """Explode each line's prefix into postings, with the token and sizes bit-packed into a single ``entry``.

    The join key encodes part of the length filter. Each token is emitted once per possible *scale* (floor of log2) of
    the overlap with a matching line, with that scale added to it. Lines of very different lengths thus never join.
    """
    size = col("size")
    n_tokens = col("n_tokens")
    token = col("token")
    scales = sequence(
        _floor_log2(n_tokens - floor_multiply(n_tokens, 1 - threshold)),
        _floor_log2(size),
    )
    # The outer explode variants stop Spark from evaluating each array a second time to check that it is non-empty.
    with_scales = _with_prefixes(lines, sketch, threshold).withColumn(
        "scale", explode_outer(scales)
    )
    postings = with_scales.select(
        "*", posexplode_outer("prefix").alias("position", "token")
    )

    max_overlap = least(size, size - col("position") + extra_prefix_length(size))
    max_match_size = _add_collision_margin(
        floor_multiply(max_overlap, 1 + 1 / threshold) - size
    )
    is_hot = token >= (2 * sketch.crowded_above_level + 1) << 31
    entry = shiftleft(token + col("scale"), 32 - 2 * _SIZE_BITS) + is_hot.cast("int")
    for value in (size, max_match_size):
        entry = shiftleft(entry, _SIZE_BITS) + least(value, lit(_LARGEST_SIZE))
    feasible_postings = postings.filter(max_overlap >= _bit_mask(col("scale")))
    return feasible_postings.select(
        entry.alias("entry"), "line", "bitmap", "half_bitmap"
    )


def _unpack_posting(side: str) -> tuple[Posting, Column]:
    """Unpack a row from :func:`_build_packed_postings` into a posting and its hot-key flag."""

    def extract_bits(offset: int, mask: int) -> Column:
        return shiftrightunsigned(f"{side}.entry", offset).bitwiseAND(mask)

    sizes = {
        "size": extract_bits(_SIZE_BITS, _LARGEST_SIZE),
        "largest": extract_bits(0, _LARGEST_SIZE),
    }
    return (
        Posting.named(f"{side}.")._replace(token=extract_bits(32, -1), **sizes),
        extract_bits(2 * _SIZE_BITS, 1) == 1,
    )


def _add_collision_margin(n_tokens: Column) -> Column:
    return n_tokens + 1 + shiftright(n_tokens, 10)


def _floor_log2(count: Column) -> Column:
    return length(F.bin(count)) - 1


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
