"""Nearest-neighbour search, k-means clustering and PCA on the nine audio features."""

from __future__ import annotations

import logging
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from laurelbeat.operators.clustering import k_means
from laurelbeat.operators.neighbors import nearest_neighbors
from laurelbeat.operators.statistics import compute_moments
from laurelbeat.plans.etl.cleaning import deduplicate_tracks
from laurelbeat.schemas import FEATURES
from laurelbeat.sources.scratch import materialize

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's output ``rows`` and a ``report`` of its metrics and fitted parameters."""

    rows: DataFrame
    report: dict[str, Any]


def log_model_result(model_name: str, df: DataFrame, **report: Any) -> ModelResult:
    """Log a model's report and return it with the output rows."""
    log.info("%s: %s", model_name, report)
    return ModelResult(df, report)


def prepare_track_features(tracks_raw: DataFrame) -> DataFrame:
    """Keep the first row per track, drop those with null or non-finite features, and materialize for repeated scans."""
    all_finite = " AND ".join(f"abs({feature}) < double('inf')" for feature in FEATURES)
    tracks = deduplicate_tracks(tracks_raw.filter(col("track_id").isNotNull())).filter(
        all_finite
    )
    return materialize(
        tracks.select("track_id", "popularity", "track_genre", *FEATURES), "features"
    )


def centered_weighted_sum(weights: np.ndarray, means: np.ndarray) -> Column:
    """Return the dot product of ``weights`` and the features after subtracting ``means``."""
    terms = zip(FEATURES, means.tolist(), weights.tolist())
    return sum((col(name) - mean) * weight for name, mean, weight in terms)


def to_feature_dict(values: np.ndarray) -> dict[str, float]:
    """Map each feature name to its entry in ``values``."""
    return dict(zip(FEATURES, values.tolist()))


def similar_tracks(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Return each track's ``k`` nearest neighbours in standardised feature space."""
    return nearest_neighbors(_standardise_features(tracks), k).withColumnRenamed(
        "id", "track_id"
    )


def audio_clusters(tracks: DataFrame, k: int = 8) -> ModelResult:
    """Return each track's 1-based ``cluster`` and ``distance`` to its centroid, and report the sizes and centroids."""
    assignments, centroids, sizes = k_means(_standardise_features(tracks), k)
    df = assignments.select(
        col("id").alias("track_id"), (col("cluster") + 1).alias("cluster"), "distance"
    )
    return log_model_result(
        "Audio clusters",
        df,
        sizes=sizes,
        centres=[to_feature_dict(centroid) for centroid in centroids],
    )


def fit_pca(tracks: DataFrame) -> ModelResult:
    """Project tracks onto the first two principal components, and report the axes and explained variance ratios."""
    moments = compute_moments(tracks, FEATURES)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.standardised_covariance)
    # Flip each axis so its largest-magnitude loading is positive. Round so floating-point noise cannot break ties.
    axes = [
        axis * np.sign(axis[np.abs(axis).round(9).argmax()])
        for axis in eigenvectors.T[:-3:-1]
    ]
    projections = (
        centered_weighted_sum(axis * moments.scale, moments.mean) for axis in axes
    )
    df = (
        tracks.select("track_id", *projections)
        .toDF("track_id", "pc1", "pc2")
        .filter(lit(moments.count > 1))
    )
    variance_ratios = (eigenvalues[:-3:-1] / (eigenvalues.sum() or 1)).tolist()
    return log_model_result(
        "Principal components",
        df,
        axes=[to_feature_dict(axis) for axis in axes],
        variance_shares=variance_ratios,
    )


def _standardise_features(tracks: DataFrame) -> DataFrame:
    """Return each track's ``id`` and feature ``vector``, standardised to zero mean and unit variance.

    A distributed floating-point sum depends on the order of its terms. The means and scales are rounded so that the
    same tracks produce identical vectors regardless of partitioning or row order.
    """
    moments = compute_moments(tracks, FEATURES)
    scaled_features = []
    for name, mean, exact_scale in zip(FEATURES, moments.mean.tolist(), moments.scale):
        scale = float(f"{exact_scale:.9e}")
        scaled_features.append(
            (col(name) - round(mean * scale, 6) / scale) * scale if scale else lit(0.0)
        )
    return tracks.select(
        col("track_id").alias("id"), array(*scaled_features).alias("vector")
    )
