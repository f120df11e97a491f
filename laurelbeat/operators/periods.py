"""Collapse timestamped readings into periods of constant value (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, max_by

from laurelbeat.functions.numbers import utc_day_number


def constant_periods(
    readings: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return ``valid_from``, ``valid_to`` (null if open) and the ``readings`` count per key and run of equal values.

    A key must have at most one reading per timestamp. To avoid a window over all readings of a key, runs are computed
    per day, and only each day's first and last run are then merged across days.
    """
    daily_keys = [key_col, "_day"]
    open_periods = readings.select(
        key_col,
        utc_day_number(time_col).alias("_day"),
        col(time_col).alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        value_col,
        lit(1).alias("readings"),
    )
    daily_periods = _merge_adjacent_periods(open_periods, daily_keys, value_col)
    is_boundary_run = (col("_run") == 1) | col("valid_to").isNull()
    cross_day_periods = _merge_adjacent_periods(
        daily_periods.filter(is_boundary_run), [key_col], value_col
    )
    columns = [key_col, "valid_from", "valid_to", value_col, "readings"]
    return (
        daily_periods.filter(~is_boundary_run)
        .select(*columns)
        .unionByName(cross_day_periods.select(*columns))
    )


def _merge_adjacent_periods(
    periods: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Close each open period at the next one's start, and merge the two if their values are equal."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    follows_open_period = lag(col("valid_to").isNull(), 1, False).over(window)
    continues_run = follows_open_period & lag(value_col).over(window).eqNullSafe(
        col(value_col)
    )
    closed_at = coalesce("valid_to", lead("valid_from").over(window))
    return (
        periods.withColumns({"_starts": ~continues_run, "valid_to": closed_at})
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("readings").alias("readings"),
        )
    )
