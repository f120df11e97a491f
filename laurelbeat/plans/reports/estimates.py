"""Approximate KPIs for warehouses where exact distinct counts are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from laurelbeat.plans.reports.standard import with_genre
from laurelbeat.sources.warehouse import Star

# HyperLogLog sketches with 2^14 registers: 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14


def approx_kpis_by_genre(star: Star) -> DataFrame:
    """Count fact rows exactly and estimate distinct tracks, artists and winning artists, per genre and overall.

    The total row merges the per-genre sketches, so the fact table is scanned only once.
    """
    sketch_inputs = {
        "approx_tracks": xxhash64("track_id"),
        "approx_artists": col("artist_id"),
        "approx_winning_artists": when(col("is_winner"), col("artist_id")),
    }
    sketches = (
        hll_sketch_agg(value, SKETCH_BITS).alias(name)
        for name, value in sketch_inputs.items()
    )
    per_genre = (
        with_genre(star.fact_music, star)
        .groupBy("genre")
        .agg(count("*").alias("fact_rows"), *sketches)
    )

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(name)

    merged = per_genre.rollup("genre").agg(
        F.sum("fact_rows").alias("fact_rows"), *map(estimate_distinct, sketch_inputs)
    )
    return merged.select(col("genre").isNull().alias("is_total"), "*").fillna(
        {"genre": "all"}
    )
