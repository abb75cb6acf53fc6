"""Tests for k-means clustering that validate results by recomputing all distances."""

import numpy as np
import pytest

from caseatlas.days import ALL_DAYS, DayRange
from caseatlas.models import queries
from caseatlas.models.clusters import cluster_curve_shapes, cluster_map_markers
from caseatlas.operators.kmeans import refine_centres
from tests.compare import assert_rows, sorted_rows, run_sql
from tests.samples import MAX_INT, day, make_dataframe, regional_row


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def check_markers(result):
    rows = np.array(sorted_rows(result))
    positions = rows[:, :2]
    weights = rows[:, 2]
    labels = rows[:, 3].astype(int)
    assert set(labels) == set(range(min(50, len(rows))))
    centroids = np.array(
        [
            np.average(positions[labels == c], 0, weights[labels == c])
            for c in np.unique(labels)
        ]
    )
    np.testing.assert_allclose(rows[:, 4:], centroids[labels])
    sq_distances = squared_distances(positions, centroids)
    cost = weights @ sq_distances[np.arange(len(rows)), labels]
    assert weights @ sq_distances.min(axis=1) >= 0.99 * cost
    if len(rows) > 50:
        single_cluster_cost = (
            weights
            @ squared_distances(positions, np.average(positions, 0, weights))[:, 0]
        )
        assert cost <= 0.05 * single_cluster_cost


@pytest.mark.parametrize("tables", ["large_data", "awkward_data"])
def test_marker_clusters_cover_all_positions_and_converge(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.map_marker_clusters(spark, data_dir).toArrow()
    check_markers(result)
    positions_sql = """
        SELECT latitude, longitude, sum(confirmed)::BIGINT AS total FROM regional_based
        WHERE updated BETWEEN '2024-03-25' AND '2024-03-31' AND latitude <> 0 AND longitude <> 0
          AND abs(latitude) <= 90 AND abs(longitude) <= 180
        GROUP BY ALL HAVING total > 0
    """
    assert_rows(result.select([0, 1, 2]), sorted_rows(run_sql(positions_sql, data_dir)))


@pytest.mark.parametrize("size", [1, 50, 51, 6000])
def test_marker_clusters_handle_two_nearby_points_with_extreme_weights(spark, size):
    rng = np.random.default_rng(size)
    positions = [(10.0, 10.0), (10.1, 10.0), *rng.uniform(1, 80, (size, 2)).tolist()][
        :size
    ]
    rows = [
        regional_row(1, MAX_INT if i < 2 else 1 + i % 7, at=position)
        for i, position in enumerate(positions)
    ]
    check_markers(
        cluster_map_markers(make_dataframe(spark, rows, "regional_based"), ALL_DAYS)
    )


def test_empty_cluster_is_reinitialised(spark):
    rows = [([position], 1.0) for position in (0.0, 1.0, 10.0, 30.0)]
    vectors_df = spark.createDataFrame(rows, ["vector", "weight"])
    clustering = refine_centres(vectors_df, np.array([[0.0], [20.0], [900.0]]))
    assert sorted(clustering.means[:, 0]) == [0.5, 10.0, 30.0]


def test_curve_clusters_converge_with_low_inertia(spark, large_data):
    clusters = (
        queries.curve_shape_clusters(spark, large_data).toPandas().set_index("region")
    )
    weekly_sql = """
        SELECT region, week(updated) AS week, sum(confirmed)::BIGINT AS cases FROM regional_based
        WHERE updated BETWEEN '2024-01-01' AND '2024-03-31' GROUP BY ALL
    """
    curves = (
        run_sql(weekly_sql, large_data)
        .to_pandas()
        .pivot(index="region", columns="week")
        .fillna(0)
    )
    curves = curves[curves.sum(axis=1) >= 1000]
    assert clusters.confirmed.to_dict() == curves.sum(axis=1).to_dict()

    features = curves.div(curves.sum(axis=1), axis=0).to_numpy()
    labels = clusters.cluster[curves.index].to_numpy()
    sq_distances = squared_distances(
        features, np.array([features[labels == c].mean(axis=0) for c in range(8)])
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    single_cluster_cost = ((features - features.mean(axis=0)) ** 2).sum()
    assert (
        sq_distances[np.arange(len(labels)), labels].sum() <= 0.6 * single_cluster_cost
    )


def test_curve_clustering_is_scale_invariant(spark):
    curves = {"a": (900, 100), "b": (9000, 1000), "c": (0, 1000), "too small": (0, 999)}
    rows = [
        regional_row(1 + 7 * week, curve[week], region)
        for region, curve in curves.items()
        for week in (0, 1)
    ]
    result = cluster_curve_shapes(
        make_dataframe(spark, rows, "regional_based"), DayRange(day(1), day(14))
    )
    cluster_by_region = dict(sorted_rows(result.select("region", "cluster")))
    assert cluster_by_region.keys() == {"a", "b", "c"}
    assert cluster_by_region["a"] == cluster_by_region["b"] != cluster_by_region["c"]
