"""Fuzzy matching of artist name variants that an exact join misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, length, lit

from laurelbeat.functions.text import normalize_key, compact_key
from laurelbeat.operators.edit_distance import nearest_names, one_edit_links
from laurelbeat.operators.graph import connected_components
from laurelbeat.operators.joins import lookup_join
from laurelbeat.plans.artists.credits import track_credits
from laurelbeat.schemas import PLACEHOLDER_KEYS
from laurelbeat.sources.scratch import materialize

# For shorter names, an edit distance of one or two is more likely to be a different artist than a typo.
MIN_COMPARED_LENGTH = 6


def closest_catalogue_artists(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """For each clean award artist key with no clean track, find the nearest track artist key within two edits."""
    all_keys = tracks.select("artist_key", lit(False).alias("is_award")).unionByName(
        awards.select("artist_key", lit(True).alias("is_award"))
    )
    keys = all_keys.groupBy(col("artist_key").alias("name")).agg(
        count_if("is_award").alias("award_entries"),
        bool_and("is_award").alias("is_unmatched"),
    )
    keys = materialize(keys, "artist-keys").filter(
        length("name") >= MIN_COMPARED_LENGTH
    )
    unmatched = keys.filter("is_unmatched")
    return (
        nearest_names(unmatched, keys.filter("NOT is_unmatched"))
        .join(unmatched, "name")
        .select(
            col("name").alias("award_key"),
            col("nearest").alias("track_key"),
            "distance",
            "award_entries",
        )
    )


def alias_groups(tracks: DataFrame, awards_raw: DataFrame) -> DataFrame:
    """Cluster the artist names in track credits and awards into connected components of similar spellings.

    Two names share an edge if they differ only in spaces and punctuation, or by one edit.
    """
    all_names = (
        track_credits(tracks)
        .select("artist_key")
        .union(awards_raw.select(normalize_key("artist")))
        .toDF("name")
    )
    names = materialize(all_names.distinct(), "names").filter(
        ~col("name").isin(*PLACEHOLDER_KEYS)
    )

    compacted = names.withColumn("squeezed", compact_key("name"))
    canonical_names = (
        compacted.groupBy("squeezed")
        .agg(F.min("name").alias("b"), count("*").alias("n"))
        .filter("n > 1")
    )
    compact_key_edges = lookup_join(
        compacted, canonical_names, "squeezed", "inner"
    ).select(col("name").alias("a"), "b")
    edges = compact_key_edges.unionByName(
        one_edit_links(names.filter(length("name") >= MIN_COMPARED_LENGTH))
    )
    return connected_components(names.toDF("node"), edges).toDF(
        "artist_key", "group_key", "group_size"
    )
