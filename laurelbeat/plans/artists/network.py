"""The collaboration graph of artists who share tracks. All functions take the output of ``line_ups``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get

from laurelbeat.functions.numbers import rounded_ratio
from laurelbeat.operators.graph import connected_components, page_rank
from laurelbeat.operators.pairs import pair_totals
from laurelbeat.sources.scratch import materialize


def collaboration_pairs(tracks: DataFrame) -> DataFrame:
    """Return each pair of collaborating artists with the count and mean popularity of their shared tracks."""
    aggregates = {
        "shared_tracks": count("*"),
        "points": F.sum("popularity"),
        "rated": count("popularity"),
    }
    return pair_totals(tracks, "artist_keys", aggregates).select(
        col("a").alias("artist_a"),
        col("b").alias("artist_b"),
        "shared_tracks",
        rounded_ratio(col("points"), col("rated"), 2).alias("avg_popularity"),
    )


def collaboration_components(tracks: DataFrame) -> DataFrame:
    """Return each artist with the minimum key and the size of their connected component.

    Linking a track's artists to its first artist gives the same components as linking every pair.
    """
    credits = materialize(tracks.select("artist_keys"), "line-ups")
    edges = credits.select(
        get("artist_keys", 0).alias("a"), explode("artist_keys").alias("b")
    )
    return connected_components(_artist_nodes(credits), edges).toDF(
        "artist_key", "component_key", "component_size"
    )


def influence_rank(
    tracks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's degree and PageRank, with edges weighted by the number of shared tracks."""
    credits = materialize(tracks.select("artist_keys"), "line-ups")
    edges = pair_totals(credits, "artist_keys", {"weight": count("*")})
    return page_rank(
        _artist_nodes(credits), edges, iterations, damping
    ).withColumnRenamed("node", "artist_key")


def _artist_nodes(credits: DataFrame) -> DataFrame:
    return credits.select(explode("artist_keys").alias("node")).distinct()
