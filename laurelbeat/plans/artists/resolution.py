"""Entity resolution of free-text award credits to catalogue artists.

A credit is split into segments on separators such as ``&`` and ``featuring``. Those also occur inside names, so every
span of consecutive segments that is short enough to match a catalogue name is a candidate *mention*. Each mention is
matched exactly, then by normalised spelling, then by edit distance. Where matched mentions overlap, the longer is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    exists,
    explode,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from laurelbeat.functions.text import normalize_key, compact_key, without_accents
from laurelbeat.operators.edit_distance import nearest_names
from laurelbeat.operators.joins import lookup_join
from laurelbeat.schemas import PLACEHOLDER_KEYS
from laurelbeat.sources.scratch import materialize

# Separators between artists in a normalised credit. A comma before a suffix such as "jr." is part of the name.
ARTIST_SEPARATOR_PATTERN = r" ?[;/] ?|,? (?:&|\+|and|with|featuring|feat\.?|ft\.?|vs\.?|x) |, (?!(?:jr|sr|ii|iii)\b)"

# Base confidence per match method. Typo matches are further scaled by 1 - edit distance / name length.
CONFIDENCE = {"exact": 1.0, "variant": 0.9, "typo": 0.85}
PART_OF_CREDIT_FACTOR = 0.95

# Fuzzy matching allows one edit per CHARACTERS_PER_TYPO characters of a name, up to MAX_TYPOS edits.
CHARACTERS_PER_TYPO = 6
MAX_TYPOS = 2


def resolve_credits(awards: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per clean award and catalogue artist matched in its credit. Unmatched credits are dropped.

    ``catalogue`` has each ``artist_key`` with its number of ``tracks``; ties between spellings go to the one with more
    tracks. ``mention`` is the matched text, ``method`` the match method, and ``confidence`` a score up to 1 that ranks
    matches for review; it is not a calibrated probability.
    """
    credits = awards.select(
        "src_row", col("artist").alias("credit"), col("artist_key").alias("credit_key")
    )
    credit_keys = (
        credits.select("credit_key")
        .filter(~col("credit_key").isin(*PLACEHOLDER_KEYS))
        .distinct()
    )
    catalogue = materialize(
        catalogue.withColumn("name", _normalize_spelling("artist_key")), "catalogue"
    )
    max_name_length = catalogue.agg(F.max(F.length("name"))).first()[0] or 0
    mentions = materialize(
        _extract_mentions(credit_keys, max_name_length + MAX_TYPOS), "mentions"
    )
    matches = lookup_join(
        mentions,
        _match_mentions(mentions.select("mention").distinct(), catalogue),
        "mention",
        "inner",
    )
    confidence = col("confidence") * when(col("is_whole"), 1.0).otherwise(
        PART_OF_CREDIT_FACTOR
    )
    best_matches = _drop_overlapping_matches(
        matches.withColumn("confidence", F.round(confidence, 4))
    )
    return lookup_join(credits, best_matches, "credit_key", "inner").select(
        col("src_row").alias("award_src_row"),
        "credit",
        "mention",
        "artist_key",
        "method",
        "confidence",
    )


def _normalize_spelling(key: Column | str) -> Column:
    """Strip a leading article, accents, spaces and punctuation from a key, and replace 'and' with '&'."""
    text = replace(regexp_replace(key, "^the ", ""), lit(" and "), lit("&"))
    return translate(compact_key(without_accents(text)), ".,!()[]’“”", "")


def _extract_mentions(credits: DataFrame, max_length: int) -> DataFrame:
    """Explode each credit into one row per ``mention``, spanning its segments from ``start`` to ``end`` (exclusive).

    Spans whose normalised segments alone exceed ``max_length`` characters cannot match any name and are skipped.
    """
    text = normalize_key(translate("credit_key", "()[]", "    "))
    start = col("start")
    end = col("end")
    segment_count = size("pieces")
    is_full_credit = end - start == segment_count
    prefix = array_join(F.slice("joined_pieces", start + 1, end - start - 1), "")
    mention = when(is_full_credit, col("credit_key")).otherwise(
        concat(prefix, element_at("pieces", end))
    )
    lengths = transform(
        "pieces", lambda segment: F.length(_normalize_spelling(segment))
    )
    offsets = aggregate(
        lengths,
        lit([0]),
        lambda acc, length: array_append(acc, array_max(acc) + length),
    )
    valid_ends = F.filter(
        sequence(start + 1, segment_count),
        lambda i: col("offsets")[i] - col("offsets")[start] <= max_length,
    )
    return (
        credits.withColumn("pieces", split(text, ARTIST_SEPARATOR_PATTERN))
        .withColumn(
            "joiners", regexp_extract_all(text, lit(ARTIST_SEPARATOR_PATTERN), 0)
        )
        .withColumn(
            "joined_pieces",
            zip_with("pieces", "joiners", lambda segment, sep: concat(segment, sep)),
        )
        .withColumn("offsets", offsets)
        .withColumn("start", explode(sequence(lit(0), segment_count - 1)))
        .withColumn("end", explode(valid_ends))
        .select(
            "credit_key",
            "start",
            "end",
            is_full_credit.alias("is_whole"),
            mention.alias("mention"),
        )
    )


def _match_mentions(mentions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the best-matching catalogue artist for each distinct mention, dropping unmatched mentions."""
    top_artist_key = F.min(struct(-col("tracks"), "artist_key"))["artist_key"]
    spellings = (
        catalogue.filter(col("name") != "")
        .groupBy("name")
        .agg(top_artist_key.alias("spelt_key"))
    )
    exact_lookup = catalogue.select(
        col("artist_key").alias("mention"), col("artist_key").alias("exact_key")
    )
    normalized = mentions.join(exact_lookup, "mention", "left").withColumn(
        "name", _normalize_spelling("mention")
    )
    lookup_results = materialize(lookup_join(normalized, spellings, "name"), "lookups")

    unmatched = lookup_results.filter(
        col("spelt_key").isNull() & (F.length("name") >= CHARACTERS_PER_TYPO)
    )
    fuzzy_matches = nearest_names(
        unmatched.select("name").distinct(), spellings.select("name")
    )
    fuzzy_matches = lookup_join(
        fuzzy_matches.filter(col("distance") * CHARACTERS_PER_TYPO <= F.length("name")),
        spellings.toDF("nearest", "typo_key"),
        "nearest",
    )
    is_exact = col("exact_key").isNotNull()
    is_typo = col("distance").isNotNull()
    method = when(is_exact, "exact").when(is_typo, "typo").otherwise("variant")
    confidence_by_method = create_map(
        *(lit(value) for entry in CONFIDENCE.items() for value in entry)
    )
    similarity = 1 - coalesce(try_divide("distance", F.length("name")), lit(0))
    return (
        lookup_join(lookup_results, fuzzy_matches, "name")
        .select(
            "mention",
            coalesce("exact_key", "spelt_key", "typo_key").alias("artist_key"),
            method.alias("method"),
            (confidence_by_method[method] * similarity).alias("confidence"),
        )
        .filter(col("artist_key").isNotNull())
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Greedily select each credit's matches by priority, skipping any that overlap a selected span or repeat its artist."""
    priority = struct(col("end") - col("start"), "confidence", -col("start")).alias(
        "priority"
    )
    match_struct = struct(
        priority, "start", "end", "mention", "artist_key", "method", "confidence"
    )

    def append_if_no_conflict(acc: Column, candidate: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            overlaps = (other["start"] < candidate["end"]) & (
                candidate["start"] < other["end"]
            )
            return overlaps | (other["artist_key"] == candidate["artist_key"])

        return when(exists(acc, conflicts_with), acc).otherwise(
            concat(acc, array(candidate))
        )

    per_credit = matches.groupBy("credit_key").agg(
        sort_array(collect_list(match_struct), asc=False).alias("links")
    )
    return per_credit.select(
        "credit_key",
        inline(aggregate("links", F.slice("links", 1, 0), append_if_no_conflict)),
    )
