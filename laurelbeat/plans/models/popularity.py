"""Linear regression of track popularity on audio features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from laurelbeat.operators.statistics import compute_moments
from laurelbeat.plans.models.sound import (
    ModelResult,
    to_feature_dict,
    log_model_result,
    centered_weighted_sum,
)
from laurelbeat.schemas import FEATURES


def popularity_regression(tracks: DataFrame) -> ModelResult:
    """Return each track's ``predicted`` popularity, and report the coefficients and R-squared.

    Fits least squares on tracks with positive popularity, using only their means and covariance matrix. The system is
    solved in standardised units to handle constant, collinear or differently scaled features.
    """
    is_training = coalesce(col("popularity") > 0, lit(False))
    moments = compute_moments(tracks.filter(is_training), [*FEATURES, "popularity"])
    feature_means = moments.mean[:-1]
    mean_popularity = float(moments.mean[-1])
    feature_cov, target_cov = np.hsplit(moments.standardised_covariance[:-1], [-1])
    solution = np.linalg.lstsq(feature_cov, target_cov[:, 0], rcond=1e-12)[0]
    coefficients = solution * moments.scale[:-1] * moments.deviation[-1]

    predicted = when(
        lit(moments.count > 0),
        mean_popularity + centered_weighted_sum(coefficients, feature_means),
    )
    return log_model_result(
        "Popularity regression",
        tracks.select(
            "track_id",
            "popularity",
            is_training.alias("is_training"),
            predicted.alias("predicted"),
        ),
        training_tracks=moments.count,
        intercept=mean_popularity - float(coefficients @ feature_means),
        coefficients=to_feature_dict(coefficients),
        variance_explained=(
            float(solution @ target_cov[:, 0]) if moments.deviation[-1] else None
        ),
    )
