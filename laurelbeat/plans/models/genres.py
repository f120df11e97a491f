"""Predict a track's genre from its audio features.

Uses linear discriminant analysis (LDA): each genre is a Gaussian with its own mean and a shared covariance. LDA can be
fitted from aggregates, whereas multinomial regression would need around a hundred passes over the tracks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, count, greatest, lit, when

from laurelbeat.functions.numbers import overflow_safe_mean, deterministic_uniform
from laurelbeat.operators.statistics import Moments, compute_moments
from laurelbeat.operators.vectors import as_matrix
from laurelbeat.plans.models.sound import ModelResult, log_model_result
from laurelbeat.schemas import FEATURES, UNKNOWN_GENRE
from laurelbeat.session import run_concurrently
from laurelbeat.sources.scratch import materialize

TEST_FRACTION = 0.2

# The model has ten parameters per genre and is serialised with each task. Genres beyond this limit need extra passes.
GENRES_PER_PASS = 2000

# Regularisation added to the within-class variances to handle constant or collinear features.
_RIDGE = 1e-6

_PREDICTION_TYPE = "struct<score: double, genre: string>"


class _GenreBatch(NamedTuple):
    """A batch of genres with their class priors (``shares``) and standardised means (``centres``)."""

    names: tuple[str, ...]
    shares: np.ndarray
    centres: np.ndarray


def genre_prediction(
    tracks: DataFrame, genres_per_pass: int = GENRES_PER_PASS
) -> ModelResult:
    """Return each track's data split (``role``) and ``predicted_genre``, and report accuracy on the test set."""
    split = (
        when(col("track_genre") == UNKNOWN_GENRE, "unlabelled")
        .when(deterministic_uniform("track_id", "test") < TEST_FRACTION, "test")
        .otherwise("train")
    )
    tracks = tracks.fillna({"track_genre": UNKNOWN_GENRE}).withColumns(
        {"role": split, "best": lit(None).cast(_PREDICTION_TYPE)}
    )
    for pass_no, prediction in enumerate(
        _iter_batch_predictions(tracks.filter(col("role") == "train"), genres_per_pass)
    ):
        tracks = (materialize(tracks, "guesses") if pass_no else tracks).withColumn(
            "best", greatest("best", prediction)
        )
    predicted_genre = col("best.genre").alias("predicted_genre")
    predictions = materialize(
        tracks.select("track_id", "track_genre", "role", predicted_genre), "genres"
    )

    is_correct = (col("predicted_genre") == col("track_genre")).cast("int")
    test_count, accuracy = (
        predictions.filter(col("role") == "test")
        .agg(count("*"), avg(is_correct))
        .first()
    )
    return log_model_result(
        "Genre prediction", predictions, test_tracks=test_count, accuracy=accuracy
    )


def _iter_batch_predictions(
    train_df: DataFrame, genres_per_pass: int
) -> Iterator[Column]:
    """Fit the model and yield, for each batch of genres, an expression for the most likely genre and its score."""
    per_genre = train_df.groupBy("track_genre").agg(
        count("*"), array(*(overflow_safe_mean(col(name)) for name in FEATURES))
    )
    moments, genre_stats = run_concurrently(
        train_df.sparkSession,
        lambda: compute_moments(train_df, FEATURES),
        lambda: materialize(per_genre.toDF("genre", "size", "mean"), "genre-means"),
    )
    between_cov = sum(
        (batch.centres.T * batch.shares) @ batch.centres
        for batch in _iter_genre_batches(genre_stats, moments, genres_per_pass)
    )
    within_cov = (
        moments.standardised_covariance - between_cov + _RIDGE * np.eye(len(FEATURES))
    )
    for batch in _iter_genre_batches(genre_stats, moments, genres_per_pass):
        yield _predict_top_genre(batch, within_cov, moments.mean, moments.scale)


def _iter_genre_batches(
    genre_stats: DataFrame, moments: Moments, batch_size: int
) -> Iterator[_GenreBatch]:
    remaining = genre_stats
    while rows := remaining.orderBy("genre").take(batch_size):
        names, counts, means = zip(*rows)
        yield _GenreBatch(
            names,
            np.array(counts) / moments.count,
            (np.array(means) - moments.mean) * moments.scale,
        )
        if len(rows) < batch_size:
            return
        remaining = genre_stats.filter(col("genre") > names[-1])


def _predict_top_genre(
    batch: _GenreBatch, within_cov: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> Column:
    names, priors, class_means = batch
    weights = np.linalg.solve(within_cov, class_means.T)
    intercepts = np.log(priors) - np.einsum("ij,ji->i", class_means, weights) / 2

    @arrow_udf(_PREDICTION_TYPE)
    def predict(features: pa.Array) -> pa.Array:
        scores = (as_matrix(features) - mean) * scale @ weights + intercepts
        top_predictions = [
            scores.max(axis=1),
            pa.array(names).take(scores.argmax(axis=1)),
        ]
        return pa.StructArray.from_arrays(top_predictions, ["score", "genre"])

    return predict(array(*FEATURES))
