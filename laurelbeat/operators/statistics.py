"""Column completeness, correlations and covariances."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, signum, struct, when

from laurelbeat.functions.numbers import overflow_safe_mean, nan_to_null
from laurelbeat.operators.reshape import create_small_table
from laurelbeat.operators.vectors import as_matrix
from laurelbeat.session import register_module_by_value

register_module_by_value(__name__)


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and null and non-null counts. NaN counts as null."""

    def profile_column(position: int, name: str, data_type: str) -> Column:
        non_null_count = F.count(nan_to_null(name) if data_type == "double" else name)
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            non_null_count.alias("non_null_count"),
        )

    profiles = array(
        *(
            profile_column(position, *column)
            for position, column in enumerate(df.dtypes, 1)
        )
    )
    null_count = col("row_count") - col("non_null_count")
    overview = df.agg(profiles.alias("entries")).select(inline("entries"))
    return overview.withColumns({"null_count": null_count, "has_nulls": null_count > 0})


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair (``col_a``, ``col_b``) over rows where both values are finite.

    The result is null if either column is constant over those rows. Each task emits one summary per pair, using means
    and standard deviations rather than sums of squares to stay numerically stable with large means or extreme values.
    """
    columns = dict.fromkeys(name for pair in pairs for name in pair)
    values = df.select(*(col(name).cast("double") for name in columns))
    summaries = values.mapInArrow(
        partial(_summarise_pairs, pairs), "pair_no bigint, summary array<double>"
    )
    corr_df = summaries.groupBy("pair_no").applyInArrow(
        lambda group: _correlation_coefficient(group), "pair_no bigint, r double"
    )

    indexed_pairs = ((i, *pair) for i, pair in enumerate(pairs))
    pairs_df = create_small_table(
        df.sparkSession, indexed_pairs, "pair_no bigint, col_a string, col_b string"
    )
    r = col("r")
    is_perfect = (F.abs(r) > 1) | (col("col_a") == col("col_b"))
    correlation = when(is_perfect, signum(r)).otherwise(r)
    return pairs_df.join(corr_df, "pair_no", "left").select(
        "col_a", "col_b", correlation.alias("correlation")
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means, sample standard deviations and standardised covariance matrix of a few columns."""

    count: int
    mean: np.ndarray
    deviation: np.ndarray
    standardised_covariance: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """The factors that scale each column to unit standard deviation; 0 for a constant column."""
        return np.divide(
            1, self.deviation, out=np.zeros_like(self.mean), where=self.deviation > 0
        )

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix."""
        return self.standardised_covariance * np.outer(self.deviation, self.deviation)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of columns that have no missing values. A constant column has a covariance of exactly 0.

    Uses two passes (means, then centred products) to stay numerically stable with large means. Centred values are
    scaled by the column's largest magnitude so that their squares cannot overflow.
    """
    count, *stats = df.agg(
        F.count("*"),
        *(array(overflow_safe_mean(col(c)), F.min(c), F.max(c)) for c in columns),
    ).first()
    mean = np.zeros(len(columns))
    scales = np.ones(len(columns))
    scaled_cov = np.zeros((len(columns), len(columns)))
    if count > 0:
        mean[:] = [
            col_min if col_min == col_max else col_mean
            for col_mean, col_min, col_max in stats
        ]
        scales = _power_of_two_scale(np.abs(stats).max(axis=1))
    if count > 1:
        scaling_params = zip(columns, scales.tolist(), (mean / scales).tolist())
        centred_df = df.select(
            *(
                (col(name) / scale - centre).alias(name)
                for name, scale, centre in scaling_params
            )
        )
        upper = np.triu_indices(len(columns))
        sums = centred_df.selectExpr(
            *(f"sum({columns[a]} * {columns[b]})" for a, b in zip(*upper))
        ).first()
        scaled_cov[upper] = scaled_cov.T[upper] = np.array(sums) / (count - 1)
    stds = np.sqrt(np.diag(scaled_cov))
    divisors = np.where(stds > 0, stds, 1)
    return Moments(
        count, mean, stds * scales, scaled_cov / np.outer(divisors, divisors)
    )


def _power_of_two_scale(magnitudes: np.ndarray) -> np.ndarray:
    """Return a power of two near each magnitude, so that dividing by it loses no precision."""
    return np.ldexp(0.5, np.frexp(magnitudes)[1])


def _merge_summaries(summaries: np.ndarray) -> np.ndarray:
    """Merge partial summaries, given as columns of count, two means, two standard deviations and correlation."""
    counts = summaries[0]
    means = summaries[1:3]
    stds = summaries[3:5]
    coefficients = summaries[5]
    scales = _power_of_two_scale(
        np.maximum(np.abs(means), stds).max(axis=1, keepdims=True)
    )
    weights = counts / counts.sum()
    means = means / scales
    stds = stds / scales
    # Subtract the first mean so that a constant column has a standard deviation of exactly 0.
    offsets = means - means[:, :1]
    shift = (offsets * weights).sum(axis=1)
    offsets -= shift[:, None]
    merged_std = np.sqrt(((stds**2 + offsets**2) * weights).sum(axis=1))
    covariance = (
        (coefficients * stds.prod(axis=0) + offsets.prod(axis=0)) * weights
    ).sum()
    coefficient = covariance / merged_std.prod() if merged_std.all() else 0
    return np.array(
        [
            counts.sum(),
            *(means[:, 0] + shift) * scales[:, 0],
            *merged_std * scales[:, 0],
            coefficient,
        ]
    )


def _summarise_pairs(
    pairs: Sequence[tuple[str, str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries: dict[int, np.ndarray] = {}
    for batch in batches:
        values = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        for i, (a, b) in enumerate(pairs):
            finite_rows = np.flatnonzero(
                np.isfinite(values[a]) & np.isfinite(values[b])
            )
            if len(finite_rows):
                row_stats = np.zeros((6, len(finite_rows)))
                row_stats[0], row_stats[1], row_stats[2] = (
                    1,
                    values[a][finite_rows],
                    values[b][finite_rows],
                )
                batch_stats = _merge_summaries(row_stats)
                summaries[i] = (
                    _merge_summaries(np.stack([summaries[i], batch_stats], 1))
                    if i in summaries
                    else batch_stats
                )
    if summaries:
        yield pa.record_batch(
            {"pair_no": list(summaries), "summary": list(summaries.values())}
        )


def _correlation_coefficient(summaries: pa.Table) -> pa.Table:
    *_, std_a, std_b, coefficient = _merge_summaries(as_matrix(summaries["summary"]).T)
    r = pa.array([coefficient if std_a and std_b else None], pa.float64())
    return pa.table({"pair_no": summaries["pair_no"][:1], "r": r})
