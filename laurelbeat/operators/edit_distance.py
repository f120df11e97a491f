"""Fuzzy matching of names within edit distance 1 or 2, without an all-pairs comparison.

When a name is split into segments, two edits change at most two of them. Similar names can therefore be joined on
*segment signatures* (the ``skeleton`` column): hashes of the name with two segments removed. There are few per name,
but names that only share a long prefix or suffix also become candidates.

Two names within ``k`` edits also become equal when up to ``k`` characters are deleted from each. A join on these
*deletion variants* matches only similar names, but for two edits the number of variants is quadratic in the name's
length. Neither blocking strategy has false negatives.

Inputs are DataFrames with distinct values in a ``name`` column. They are read several times and should be materialized.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    from_json,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from laurelbeat.operators.joins import fan_out_join, lookup_join
from laurelbeat.session import shuffle_partitions
from laurelbeat.sources.scratch import materialize

LONG_NAME = 48
PIECES = 12
SHORT_NAME_PIECES = 4

# Maximum number of reference names compared directly per signature; roughly the variant count of a typical name.
# This affects performance only, never the result.
CROWD = 128


def nearest_names(names: DataFrame, reference: DataFrame) -> DataFrame:
    """Match each ``name`` to its ``nearest`` reference name within ``distance`` 2. Ties go to the smallest name."""
    pairs = _short_pairs(names, reference).unionByName(_long_pairs(names, reference, 2))
    best = pairs.groupBy("name").agg(F.min(struct("distance", "other")).alias("best"))
    return best.select("name", col("best.other").alias("nearest"), "best.distance")


def one_edit_links(names: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect all names that are one edit apart.

    Names that differ at one position are all linked to the smallest of them rather than pairwise. The number of names
    per variant is bounded by the alphabet, not by the size of the input.
    """
    variants = _with_deleted_position(names, 1).withColumn(
        "variant", _delete_char_at(col("name"), "position")
    )
    shorter_name = F.max(when(col("position") == 0, col("name"))).over(
        Window.partitionBy("variant")
    )
    min_name = F.min("name").over(Window.partitionBy("variant", "position"))
    edges = variants.withColumn("shorter", shorter_name).select(
        "name", coalesce("shorter", min_name).alias("other")
    )
    return (
        edges.unionByName(_long_pairs(names, names, 1).drop("distance"))
        .filter("name != other")
        .toDF("a", "b")
    )


def _delete_char_at(text: Column, position_col: str) -> Column:
    """Delete the character at a one-based position. Position 0 leaves the text unchanged."""
    return when(col(position_col) == 0, text).otherwise(
        overlay(text, lit(""), position_col, 1)
    )


def _repartition_names(names: DataFrame) -> DataFrame:
    """Repartition by name hash before exploding. Spark would skip a shuffle on the deduplicated column itself."""
    return names.repartition(shuffle_partitions(names.sparkSession), xxhash64("name"))


def _filter_short_names(names: DataFrame, max_edits: int) -> DataFrame:
    return names.filter(length("name") <= LONG_NAME + max_edits).select("name")


def _with_deleted_position(names: DataFrame, max_edits: int) -> DataFrame:
    return _repartition_names(_filter_short_names(names, max_edits)).withColumn(
        "position", explode(sequence(lit(0), length("name")))
    )


def _deletion_variant() -> Column:
    return _delete_char_at(_delete_char_at(col("name"), "position"), "earlier")


def _explode_deletion_variants(names: DataFrame) -> DataFrame:
    """Emit one row per deletion of up to two characters, with a ``digest`` to shuffle instead of the variant text."""
    earlier_position = explode(sequence(lit(0), greatest(col("position") - 1, lit(0))))
    return (
        _with_deleted_position(names, 2)
        .withColumn("earlier", earlier_position)
        .withColumn("digest", xxhash64(_deletion_variant()))
    )


def _within(candidates: DataFrame, max_edits: int) -> DataFrame:
    distance = levenshtein("name", "other", max_edits).alias("distance")
    return candidates.select("name", "other", distance).filter(col("distance") >= 0)


def _short_pairs(names: DataFrame, reference: DataFrame) -> DataFrame:
    """Return pairs within two edits, including each short name's nearest match.

    Each name is compared with the reference names that share one of its signatures. Deletion variants are generated
    only for names with a hot signature, where direct comparison would be quadratic.
    """
    query_signatures = _segment_signatures(
        _filter_short_names(names, 2), SHORT_NAME_PIECES, 2
    )
    ref_signatures = _segment_signatures(
        _filter_short_names(reference, 2), SHORT_NAME_PIECES, 0
    )
    hot_keys = materialize(
        ref_signatures.groupBy("skeleton")
        .count()
        .filter(col("count") > CROWD)
        .drop("count"),
        "crowded",
    )
    rare_signatures = lookup_join(
        ref_signatures, hot_keys, "skeleton", "anti"
    ).withColumnRenamed("name", "other")
    # Force a sort-merge join: Spark's size estimate ignores the signature explode, so it could broadcast a large side.
    candidates = lookup_join(
        query_signatures, rare_signatures.hint("merge"), "skeleton", "inner"
    )
    hot_key_names = (
        lookup_join(side, hot_keys, "skeleton", "semi").select("name").distinct()
        for side in (query_signatures, ref_signatures)
    )
    return _within(candidates, 2).unionByName(_variant_pairs(*hot_key_names))


def _variant_pairs(names: DataFrame, reference: DataFrame) -> DataFrame:
    """Return pairs within two edits, including each short name's nearest match, however similar the names are.

    Reference names that produce a variant by deleting the same positions are interchangeable for any name with that
    variant. Only the smallest is compared, so the number of candidates per variant is bounded by its length.
    """
    query_variants = materialize(
        _explode_deletion_variants(names).select("name", "digest"), "variants"
    )
    ref_variants = lookup_join(
        _explode_deletion_variants(reference),
        query_variants.select("digest"),
        "digest",
        "semi",
    )
    representatives = ref_variants.groupBy(
        "digest", "position", "earlier", _deletion_variant()
    ).agg(F.min("name").alias("other"))
    return _within(lookup_join(query_variants, representatives, "digest", "inner"), 2)


def _long_pairs(names: DataFrame, reference: DataFrame, max_edits: int) -> DataFrame:
    names, reference = (
        side.filter(length("name") > LONG_NAME) for side in (names, reference)
    )
    if reference.isEmpty() or names.isEmpty():
        return _within(names.withColumn("other", col("name")), max_edits).limit(0)
    ref_signatures = materialize(
        _segment_signatures(reference, PIECES, 0).withColumnRenamed("name", "other"),
        "skeletons",
    )
    return _within(
        fan_out_join(
            _segment_signatures(names, PIECES, max_edits),
            ref_signatures,
            ["skeleton"],
            "name",
            "other",
        ),
        max_edits,
    )


def _length_deltas(max_edits: int, adjacent: bool) -> list[tuple[int, int]]:
    """List the possible length changes of two segments after up to ``max_edits`` edits.

    For adjacent segments only the sum matters. They also cover two edits in one segment, so non-adjacent segments
    need at most one edit each.
    """
    if adjacent:
        return [(delta, 0) for delta in range(-max_edits, max_edits + 1)]
    return [
        pair
        for pair in product((-1, 0, 1), repeat=2)
        if sum(map(abs, pair)) <= max_edits
    ]


def _segment_signatures(
    names: DataFrame, num_segments: int, max_edits: int
) -> DataFrame:
    """Hash each name once for every way to remove two of its segments.

    Up to ``max_edits`` edits may have changed the lengths of the removed segments. Boundaries are based on the name's
    length before those edits, so the signature matches that of the unedited name.
    """
    plans = [
        [a, b, *deltas]
        for a, b in combinations(range(num_segments), 2)
        for deltas in _length_deltas(max_edits, b == a + 1)
    ]
    first, second, first_delta, second_delta = (
        col("plan")[index] for index in range(4)
    )
    original_length = col("length") - first_delta - second_delta

    def slice_segments(start: Column, end: Column, shift: Column) -> Column:
        start_pos, end_pos = (
            floor(segment * original_length / num_segments).cast("int")
            for segment in (start, end)
        )
        return substring("name", start_pos + shift + 1, end_pos - start_pos)

    signature = xxhash64(
        original_length,
        first,
        second,
        slice_segments(lit(0), first, lit(0)),
        slice_segments(first + 1, second, first_delta),
        slice_segments(second + 1, lit(num_segments), first_delta + second_delta),
    )
    return (
        _repartition_names(names)
        .withColumn("length", length("name"))
        .withColumn("plan", explode(from_json(lit(str(plans)), "array<array<int>>")))
        .select("name", signature.alias("skeleton"))
    )
