"""Tests that compare the models with NumPy reference implementations or evaluate them on held-out data."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from laurelbeat.operators import clustering, logistic, neighbors
from laurelbeat.operators.logistic import INTERCEPT_PENALTY, out_of_fold_probability
from laurelbeat.operators.neighbors import nearest_neighbors
from laurelbeat.operators.vectors import ConvergenceError, knn_kd_tree
from laurelbeat.plans.etl.duckdb_sql import CLEAN_AWARDS, CLEAN_TRACKS
from laurelbeat.plans.etl.views import read_clean_awards, read_clean_tracks
from laurelbeat.plans.models import queries, sound, winners
from laurelbeat.plans.models.genres import genre_prediction
from laurelbeat.schemas import FEATURES
from laurelbeat.sources.tables import read_table
from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    to_arrow_table,
    run_duckdb,
    settings,
    to_sorted_tuples,
    write_data_folder,
)


def load_track_features(folder: str) -> pd.DataFrame:
    finite_filter = " AND ".join(f"isfinite({name})" for name in FEATURES)
    sql = f"FROM ({CLEAN_TRACKS}) WHERE track_id IS NOT NULL AND {finite_filter} ORDER BY track_id"
    return run_duckdb(sql, folder).to_pandas()


def standardise_features(tracks: pd.DataFrame) -> np.ndarray:
    features = tracks[list(FEATURES)]
    stddev = features.std().where(features.max() > features.min(), np.inf)
    return ((features - features.mean()) / stddev).to_numpy()


def to_sorted_pandas(rows, *extra_sort_cols: str) -> pd.DataFrame:
    table = to_arrow_table(rows)
    return table.sort_by(
        [(name, "ascending") for name in (table.column_names[0], *extra_sort_cols)]
    ).to_pandas()


def write_feature_vectors(path, vectors, **columns) -> str:
    rows = (
        {"src_row": index, "track_id": f"t{index}", **dict(zip(FEATURES, vector))}
        | {name: values[index] for name, values in columns.items()}
        for index, vector in enumerate(np.asarray(vectors, float).tolist())
    )
    return write_data_folder(path, tracks_raw=rows)


def assert_neighbor_recall(
    actual: pd.DataFrame, ids: list[str], vectors: np.ndarray
) -> None:
    k = min(5, len(ids) - 1)
    assert list(actual.iloc[:, 0]) == [track_id for track_id in ids for _ in range(k)]
    if k < 1:
        return
    index_by_id = {track_id: index for index, track_id in enumerate(ids)}
    neighbor_indexes = actual.neighbor_id.map(index_by_id).to_numpy().reshape(-1, k)
    distances = actual.distance.to_numpy().reshape(-1, k)
    true_distances = np.linalg.norm(
        vectors[:, None] - vectors[neighbor_indexes], axis=2
    )
    assert distances == pytest.approx(true_distances, rel=1e-6, abs=1e-15)
    hits = 0
    for query_index, (query_neighbors, query_distances) in enumerate(
        zip(neighbor_indexes, distances)
    ):
        assert len({query_index, *query_neighbors}) == k + 1
        assert sorted(zip(query_distances, query_neighbors)) == list(
            zip(query_distances, query_neighbors)
        )
        true_kth_distance = np.partition(
            np.linalg.norm(vectors - vectors[query_index], axis=1), k
        )[k]
        hits += np.sum(query_distances <= true_kth_distance * (1 + 1e-6))
    assert hits >= 0.9 * len(actual)


@pytest.mark.job("similar_tracks")
def test_similar_tracks(result, folder):
    tracks = load_track_features(folder)
    actual = to_sorted_pandas(result, "position")
    assert_neighbor_recall(actual, list(tracks.track_id), standardise_features(tracks))


@pytest.mark.parametrize("count", [1, 2, 6])
def test_similar_tracks_on_tiny_datasets(spark, tmp_path, count):
    folder = write_feature_vectors(
        tmp_path, np.random.default_rng(0).random((count, 9))
    )
    test_similar_tracks(queries.similar_tracks(spark, folder), folder)


def test_hierarchical_search_handles_duplicate_vectors_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [
            rng.normal(size=(3000, 4)),
            np.ones((3000, 4)),
            2 + 1e-9 * rng.normal(size=(3000, 4)),
        ]
    )
    ids = [f"{i:05d}" for i in range(len(vectors))]
    points_df = spark.createDataFrame(pa.table({"id": ids, "vector": vectors.tolist()}))
    with settings(spark, LARGE_DATA_CONF):
        actual = to_sorted_pandas(
            nearest_neighbors(points_df, 5, cell_size=12, top_layer_points=120),
            "position",
        )
    assert_neighbor_recall(actual, ids, vectors)


def test_hierarchical_search_in_nine_dimensions_widens_until_target_recall(
    spark, caplog
):
    vectors = np.random.default_rng(5).normal(size=(4000, 9))
    ids = [f"{i:05d}" for i in range(len(vectors))]
    points_df = spark.createDataFrame(pa.table({"id": ids, "vector": vectors.tolist()}))
    with caplog.at_level(logging.INFO, nearest_neighbors.__module__):
        actual = to_sorted_pandas(
            nearest_neighbors(points_df, 5, cell_size=6, top_layer_points=150),
            "position",
        )
    assert caplog.text.count("audited") > 1
    assert_neighbor_recall(actual, ids, vectors)


@pytest.mark.parametrize("total", [500, 5000])
def test_neighbor_search_shuffles_six_rows_per_point_regardless_of_input_size(
    spark, monkeypatch, total
):
    vectors = np.random.default_rng(7).normal(size=(total, 4))
    ids = [f"{i:05d}" for i in range(total)]
    points_df = spark.createDataFrame(pa.table({"id": ids, "vector": vectors.tolist()}))
    shuffle_row_counts = []
    original_repartition = type(points_df).repartition

    def repartition_spy(rows, *args):
        shuffle_row_counts.append(rows.count())
        return original_repartition(rows, *args)

    monkeypatch.setattr(type(points_df), "repartition", repartition_spy)
    assert_neighbor_recall(
        to_sorted_pandas(nearest_neighbors(points_df, 5, cell_size=40), "position"),
        ids,
        vectors,
    )
    assert sum(shuffle_row_counts) == 6 * total


def test_neighbor_search_splits_large_partition_across_shuffle_map_tasks(
    spark, monkeypatch
):
    vectors = np.random.default_rng(10).normal(size=(2000, 4))
    ids = [f"{i:05d}" for i in range(len(vectors))]
    points_df = spark.createDataFrame(pa.table({"id": ids, "vector": vectors.tolist()}))
    expected = sorted(to_sorted_tuples(nearest_neighbors(points_df, 5, cell_size=40)))
    task_row_counts = []
    original_repartition = type(points_df).repartition

    def repartition_spy(rows, *args):
        task_counts_df = (
            rows.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        task_row_counts.extend(size for _, size in task_counts_df.collect())
        return original_repartition(rows, *args)

    monkeypatch.setattr(type(points_df), "repartition", repartition_spy)
    monkeypatch.setitem(vars(neighbors), "VISITS_PER_TASK", 1000)
    assert (
        sorted(to_sorted_tuples(nearest_neighbors(points_df, 5, cell_size=40)))
        == expected
    )
    assert sum(task_row_counts) == 6 * len(ids)
    assert max(task_row_counts) < 1300


def test_points_in_singleton_cells_get_k_neighbors(spark):
    vectors = np.vstack(
        [
            np.random.default_rng(8).normal(size=(300, 9)) * [1, 1, *[0] * 7],
            1e3 * np.eye(9),
        ]
    )
    ids = [f"{i:05d}" for i in range(len(vectors))]
    points_df = spark.createDataFrame(pa.table({"id": ids, "vector": vectors.tolist()}))
    assert_neighbor_recall(
        to_sorted_pandas(nearest_neighbors(points_df, 5, cell_size=2), "position"),
        ids,
        vectors,
    )


@pytest.mark.parametrize("count", [1, 6, 300])
def test_kd_tree_pruning_preserves_exact_nearest_neighbors(count):
    rng = np.random.default_rng(9)
    gaussian_points = rng.normal(size=(3000, 9))
    grid_points = rng.integers(2, size=(1000, 9))
    targets = np.vstack(
        [gaussian_points, grid_points, 2 + 1e-9 * rng.normal(size=(1000, 9))]
    )
    query_points = np.vstack([targets[::25], 5 * rng.normal(size=(50, 9))])
    indexes, distances = knn_kd_tree(query_points, targets, count)
    pairwise_distances = np.linalg.norm(query_points[:, None] - targets, axis=2)
    assert distances == pytest.approx(
        np.sort(pairwise_distances)[:, :count], rel=1e-9, abs=0
    )
    assert distances == pytest.approx(
        np.take_along_axis(pairwise_distances, indexes, axis=1), rel=1e-12, abs=0
    )
    assert all(len(set(query_neighbors)) == count for query_neighbors in indexes)


@pytest.mark.parametrize(
    "module, limit, job",
    [
        (clustering, "MAX_ROUNDS", queries.audio_clusters),
        (logistic, "MAX_PASSES", queries.winner_likelihood),
    ],
)
def test_fit_raises_when_not_converged(spark, folders, monkeypatch, module, limit, job):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(ConvergenceError):
        job(spark, folders["odd"])


@pytest.mark.parametrize(
    "name", ["audio_principal_components", "popularity_regression", "similar_tracks"]
)
def test_results_are_scale_invariant_with_extreme_feature_value(spark, tmp_path, name):
    vectors = np.random.default_rng(6).random((40, 9))
    vectors[0, -1] = 1e200
    unscaled_folder = write_feature_vectors(
        tmp_path / "huge", vectors, popularity=range(1, 41)
    )
    rescaled_folder = write_feature_vectors(
        tmp_path / "rescaled", vectors / vectors.max(axis=0), popularity=range(1, 41)
    )
    globals()[f"test_{name}"](
        getattr(queries, name)(spark, unscaled_folder), rescaled_folder
    )


def reference_kmeans_cost(vectors: np.ndarray, k: int, seed: int) -> float:
    unique_vectors = np.unique(vectors, axis=0)
    centroids = np.random.default_rng(seed).choice(
        unique_vectors, min(k, len(unique_vectors)), replace=False
    )
    cost = np.inf
    while True:
        squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        if squared_distances.min(axis=1).sum() >= cost:
            return cost
        cost, assignments = squared_distances.min(
            axis=1
        ).sum(), squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                vectors[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        )


@pytest.mark.job("audio_clusters")
def test_audio_clusters(result, folder):
    tracks = load_track_features(folder)
    actual = to_sorted_pandas(result)
    assert list(actual.track_id) == list(tracks.track_id)
    if tracks.empty:
        return
    vectors = standardise_features(tracks)
    clusters = actual.cluster.to_numpy()
    assert set(clusters) == set(range(1, min(8, len(np.unique(vectors, axis=0))) + 1))
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in sorted(set(clusters))]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(vectors)), clusters - 1]
    assert actual.distance.to_numpy() == pytest.approx(
        assigned_distances, rel=1e-6, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (assigned_distances**2).sum() <= 1.1 * min(
        reference_kmeans_cost(vectors, 8, seed) for seed in range(10)
    ) + 1e-9


@pytest.mark.parametrize(
    "vectors",
    [
        np.ones((1, 9)),
        np.repeat(np.eye(9)[:3], 20, axis=0),
        np.random.default_rng(2).random((15, 9)),
        np.vstack([np.zeros((15_000, 9)), np.ones((15_000, 9)), 1e-4 * np.eye(9)[:6]]),
    ],
    ids=["one track", "three sounds", "few tracks", "six rare sounds"],
)
def test_audio_clusters_with_few_distinct_vectors(spark, tmp_path, vectors):
    folder = write_feature_vectors(tmp_path, vectors)
    test_audio_clusters(queries.audio_clusters(spark, folder), folder)


def test_clusters_and_neighbors_do_not_depend_on_partitioning(spark, folders):
    tracks_df = sound.prepare_track_features(
        read_table(spark, folders["sample"], "tracks_raw")
    )
    clusters = [
        to_sorted_tuples(sound.audio_clusters(df).rows.drop("distance"))
        for df in (tracks_df, tracks_df.repartition(7))
    ]
    assert clusters[0] == clusters[1]
    assert to_sorted_tuples(sound.similar_tracks(tracks_df)) == to_sorted_tuples(
        sound.similar_tracks(tracks_df.repartition(7))
    )


@pytest.mark.job("audio_principal_components")
def test_audio_principal_components(result, folder):
    tracks = load_track_features(folder)
    actual = to_sorted_pandas(result)
    assert list(actual.track_id) == (list(tracks.track_id) if len(tracks) > 1 else [])
    if len(tracks) > 1:
        vectors = standardise_features(tracks)
        singular_vectors = np.linalg.svd(vectors, full_matrices=False)[2][:2]
        components = [
            axis * np.sign(axis[np.abs(axis).argmax()]) for axis in singular_vectors
        ]
        assert actual[["pc1", "pc2"]].to_numpy() == pytest.approx(
            vectors @ np.transpose(components), abs=1e-9
        )


def test_single_track_has_no_principal_components(spark, tmp_path):
    folder = write_feature_vectors(tmp_path, np.ones((1, 9)))
    test_audio_principal_components(
        queries.audio_principal_components(spark, folder), folder
    )


@pytest.mark.job("popularity_regression")
def test_popularity_regression(result, folder):
    tracks = load_track_features(folder)
    actual = to_sorted_pandas(result)
    train_mask = (tracks.popularity > 0).to_numpy()
    assert list(zip(actual.track_id, actual.is_training)) == list(
        zip(tracks.track_id, train_mask)
    )
    if not train_mask.any():
        assert actual.predicted.isna().all()
        return
    design_matrix = np.column_stack(
        [standardise_features(tracks), np.ones(len(tracks))]
    )
    weights = np.linalg.lstsq(
        design_matrix[train_mask],
        tracks.popularity[train_mask].to_numpy(float),
        rcond=1e-9,
    )[0]
    assert actual.predicted.to_numpy() == pytest.approx(
        design_matrix @ weights, rel=1e-8
    )


@pytest.mark.parametrize("highest_popularity", [0, 100])
def test_regression_with_constant_collinear_and_rescaled_features(
    spark, tmp_path, highest_popularity
):
    rng = np.random.default_rng(3)
    vectors = rng.random((60, 9)) * [1e-150, 1e150, 1, 1, 1, 1, 1, 1, 0] + [
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0.1,
    ]
    vectors[:, 3] = 2 * vectors[:, 2]
    popularity = rng.integers(highest_popularity + 1, size=60).tolist()
    folder = write_feature_vectors(tmp_path, vectors, popularity=popularity)
    test_popularity_regression(queries.popularity_regression(spark, folder), folder)


@pytest.mark.job("genre_prediction")
def test_genre_prediction(result, folder):
    tracks = load_track_features(folder)
    actual = to_sorted_pandas(result)
    assert list(zip(actual.track_id, actual.track_genre)) == list(
        zip(tracks.track_id, tracks.track_genre)
    )
    assert list(actual.role == "unlabelled") == list(actual.track_genre == "unknown")
    assert set(actual.predicted_genre) <= (
        set(actual.track_genre[actual.role == "train"]) or {None}
    )


@pytest.mark.parametrize(
    "genres", [[None, "unknown"], ["pop"] * 9 + [None]], ids=["no genre", "one genre"]
)
def test_genre_prediction_with_fewer_than_two_classes(spark, tmp_path, genres):
    folder = write_feature_vectors(
        tmp_path, np.ones((len(genres), 9)), track_genre=genres
    )
    test_genre_prediction(queries.genre_prediction(spark, folder), folder)


def test_genre_prediction_beats_majority_class_baseline_on_held_out_tracks(
    spark, folders
):
    predictions = to_sorted_pandas(queries.genre_prediction(spark, folders["sample"]))
    held_out = predictions[predictions.role == "test"]
    assert 0.15 <= len(held_out) / (predictions.role != "unlabelled").sum() <= 0.25
    accuracy = (held_out.predicted_genre == held_out.track_genre).mean()
    assert accuracy >= 2 * held_out.track_genre.value_counts(normalize=True).max()


def test_batching_genres_does_not_change_predictions(spark, folders):
    tracks_df = sound.prepare_track_features(
        read_table(spark, folders["odd"], "tracks_raw")
    )
    assert to_sorted_tuples(
        genre_prediction(tracks_df, genres_per_pass=3).rows
    ) == to_sorted_tuples(genre_prediction(tracks_df).rows)


def test_out_of_fold_probabilities_match_per_fold_reference_fits(spark):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(3000, 3))
    folds = rng.integers(1, 4, 3000).astype(np.int32)
    labels = rng.random(3000) < 1 / (1 + np.exp(2 - features @ [1.5, -0.5, 0]))
    columns = {
        "row": range(3000),
        "inputs": features.tolist(),
        "outcome": labels,
        "fold": folds,
    }
    examples_df = spark.createDataFrame(pa.table(columns))
    actual = to_sorted_pandas(
        examples_df.select(
            "row",
            out_of_fold_probability(examples_df, 3, 3, penalty=5.0).alias("chance"),
        )
    ).chance

    design_matrix = np.insert(features, 0, 1, axis=1)
    penalties = np.array([INTERCEPT_PENALTY, 5.0, 5.0, 5.0])
    for fold in (1, 2, 3):
        weights = brute_force.fit_logistic_regression(
            design_matrix[folds != fold], labels[folds != fold], penalties
        )
        expected = 1 / (1 + np.exp(-design_matrix[folds == fold] @ weights))
        assert actual[folds == fold].to_numpy() == pytest.approx(expected, abs=1e-4)


def area_under_roc(scores: pd.Series, has_won: pd.Series) -> float:
    return (scores.rank()[has_won].mean() - (has_won.sum() + 1) / 2) / (~has_won).sum()


@pytest.mark.job("winner_likelihood")
def test_winner_likelihood(result, folder):
    artists_sql = f"""
    SELECT artist_key, count(*), artist_key IN (SELECT artist_key FROM ({CLEAN_AWARDS}) WHERE winner)
    FROM ({CLEAN_TRACKS}) WHERE track_id IS NOT NULL AND artist_key NOT IN ('', 'unknown artist') GROUP BY artist_key
    """
    assert to_sorted_tuples(
        result.drop_columns(["fold", "probability"])
    ) == to_sorted_tuples(run_duckdb(artists_sql, folder))
    actual = to_sorted_pandas(result)
    assert actual.probability.between(0, 1).all()
    assert np.ptp([(actual.fold == fold).sum() for fold in range(1, 6)]) <= 1
    if min(actual.has_won.sum(), (~actual.has_won).sum()) >= 100:
        auc = area_under_roc(actual.probability, actual.has_won)
        assert auc >= area_under_roc(actual.tracks, actual.has_won) - 0.05


def test_winner_likelihood_has_no_target_leakage_from_own_awards(spark, folders):
    tracks_df = read_clean_tracks(spark, folders["sample"])
    awards_df = read_clean_awards(spark, folders["sample"])
    predictions_df, report = winners.winner_likelihood(tracks_df, awards_df)
    actual = to_sorted_pandas(predictions_df)
    first_fold_df = predictions_df.where("fold = 1")
    assert report["area_under_roc"] == pytest.approx(
        area_under_roc(actual.probability, actual.has_won), abs=1e-12
    )

    remaining_awards_df = awards_df.join(first_fold_df, "artist_key", "anti")
    refit_predictions = to_sorted_pandas(
        winners.winner_likelihood(tracks_df, remaining_awards_df).rows.where("fold = 1")
    )
    assert not refit_predictions.has_won.any()
    assert refit_predictions.probability.to_numpy() == pytest.approx(
        to_sorted_pandas(first_fold_df).probability.to_numpy(), abs=1e-6
    )
