"""Estimate each artist's probability of being an award winner from their tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    tanh,
    try_divide,
    xxhash64,
)

from laurelbeat.functions.numbers import finite
from laurelbeat.operators.logistic import out_of_fold_probability
from laurelbeat.operators.numbering import number_rows, running_total
from laurelbeat.plans.models.sound import ModelResult, log_model_result
from laurelbeat.schemas import FEATURES, PLACEHOLDER_KEYS

FOLDS = 5

# Typical range of each feature. Scaling by fixed ranges instead of fitted statistics avoids leakage between folds.
SCALING_RANGES = {
    "popularity": (0, 100),
    **dict.fromkeys(FEATURES, (0, 1)),
    "loudness": (-30, 0),
    "tempo": (40, 200),
}

# Regularisation strength, in units of one artist's loss. Limits overfitting when there are few winners.
PENALTY = 10.0


def winner_likelihood(tracks: DataFrame, awards: DataFrame) -> ModelResult:
    """Predict each lead artist's ``probability`` of having won from cleaned tracks and awards, and report ROC AUC.

    Artists are split into five equal folds. Each fold is scored by a logistic regression trained on the other four.
    """
    features = _artist_feature_aggregates()
    winners = awards.filter("winner").select("artist_key", "winner").distinct()
    artists = (
        tracks.filter(
            col("track_id").isNotNull() & ~col("artist_key").isin(*PLACEHOLDER_KEYS)
        )
        .groupBy("artist_key")
        .agg(count("*").alias("tracks"), array(*features).alias("inputs"))
        .join(winners, "artist_key", "left")
    )
    with_folds = number_rows(
        artists, [xxhash64("artist_key"), "artist_key"], "deal", start=0
    ).withColumns(
        {
            "outcome": col("winner").isNotNull(),
            "fold": (col("deal") % FOLDS + 1).cast("int"),
        }
    )
    probability = out_of_fold_probability(
        with_folds, len(features), FOLDS, PENALTY
    ).alias("probability")
    predictions = with_folds.select(
        "artist_key", "tracks", col("outcome").alias("has_won"), "fold", probability
    )
    return log_model_result(
        "Winner likelihood", predictions, area_under_roc=_area_under_roc(predictions)
    )


def _artist_feature_aggregates() -> list[Column]:
    """Return the model's features as non-null aggregate expressions over an artist's tracks."""

    def scale_feature(name: str) -> Column:
        low, high = SCALING_RANGES[name]
        return tanh(
            (finite(col(name).cast("double")) - (low + high) / 2) / (high - low)
        )

    scaled_features = [
        F.max(scale_feature("popularity")),
        *(avg(scale_feature(name)) for name in SCALING_RANGES),
    ]
    log_counts = [log(count("*")), log(count_distinct("track_genre"))]
    return log_counts + [coalesce(feature, lit(0.0)) for feature in scaled_features]


def _area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC, counting ties as half. Return None unless both classes are present."""
    counts_by_score = predictions.groupBy("probability").agg(
        count_if("has_won").alias("winners"), count_if(~col("has_won")).alias("others")
    )
    cumulative_counts = running_total(
        counts_by_score.withColumn("curve", lit("all")),
        "curve",
        "probability",
        "others",
    )
    positives = col("winners").cast("double")
    auc = try_divide(
        F.sum(positives * (col("before") + col("others") / 2)),
        F.sum(positives * col("whole")),
    )
    return cumulative_counts.agg(auc).first()[0]
