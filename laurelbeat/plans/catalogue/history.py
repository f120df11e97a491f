"""Track popularity history, which the warehouse does not retain across reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from laurelbeat.operators.periods import constant_periods


def build_popularity_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 popularity history per track by event time, keeping the highest ``update_id`` on ties."""
    deduped_updates = (
        updates.filter(
            "track_id IS NOT NULL AND observed_at IS NOT NULL AND popularity IS NOT NULL"
        )
        .groupBy("track_id", "observed_at")
        .agg(max_by("popularity", "update_id").alias("popularity"))
    )
    return constant_periods(deduped_updates, "track_id", "observed_at", "popularity")
