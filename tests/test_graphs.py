"""Tests that compare connected components and spatial clustering with brute-force results."""

import math
import random
from itertools import combinations

import pytest

from caseatlas.days import ALL_DAYS
from caseatlas.models.clusters import cluster_outbreak_areas
from caseatlas.operators.components import find_components
from tests.compare import sorted_rows
from tests.samples import make_dataframe, regional_row

KM_PER_DEGREE = 6371 * math.pi / 180


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "spread", [False, True], ids=["in one task", "over many tasks"]
)
def test_connected_components_of_path_star_and_sparse_graphs(spark, settings, spread):
    if spread:
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    nodes = [rng.choice("aZ\u00e9") + str(i) for i in range(600)]
    rng.shuffle(nodes)
    edges = [
        *zip(nodes[:199], nodes[1:200], strict=True),
        *((nodes[200], spoke) for spoke in nodes[200:400]),
        *(tuple(rng.choices(nodes[400:], k=2)) for _ in range(120)),
    ]
    edges_df = spark.createDataFrame(edges + edges[:50], ["one", "other"])
    components = find_components(edges_df, links_per_task=10 if spread else 1000)
    labelled_df = components.label(spark.createDataFrame(nodes, "string"), "value")
    assert dict(sorted_rows(labelled_df)) == reference_components(nodes, edges)


def distance_km(point_a, point_b) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, position) for position in (point_a, point_b)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def area_ids(spark, positions) -> list[int]:
    rows = [
        regional_row(1, 100, f"{i:05}", position, id=i)
        for i, position in enumerate(positions)
    ]
    areas_df = cluster_outbreak_areas(
        make_dataframe(spark, rows, "regional_based"), ALL_DAYS
    )
    return [
        cluster_id
        for _, cluster_id in sorted_rows(areas_df.select("region", "cluster_id"))
    ]


def random_positions(rng, num_points, latitude, longitude, max_offset_degrees):
    def jitter(centre):
        return centre + rng.uniform(-max_offset_degrees, max_offset_degrees)

    return [
        (jitter(latitude), (jitter(longitude) + 180) % 360 - 180)
        for _ in range(num_points)
    ]


def test_areas_match_brute_force_for_dense_clusters_pole_and_antimeridian(spark):
    rng = random.Random(2)
    positions = [
        *random_positions(rng, 250, 40, 10, 4),
        *random_positions(rng, 100, -20, 180, 2),
        *((rng.uniform(88.5, 90), rng.uniform(-180, 180)) for _ in range(60)),
        *[(5.0, 5.0)] * 40,
    ]
    for cluster_index in range(8):
        positions += random_positions(rng, 90, 10 + cluster_index * 0.545, 60, 0.05)
    indexed_positions = list(enumerate(positions))
    edges = [
        (a, b)
        for (a, point_a), (b, point_b) in combinations(indexed_positions, 2)
        if distance_km(point_a, point_b) <= 50
    ]
    expected = reference_components(range(len(positions)), edges)
    assert area_ids(spark, positions) == list(expected.values())


@pytest.mark.parametrize(("gap_km", "areas"), [(49.999, 1), (50.0, 1), (50.001, 2)])
def test_dense_clusters_merge_when_closest_pair_is_within_threshold(
    spark, gap_km, areas
):
    offsets = [i * 1e-4 for i in range(300)]
    south_cluster = [(30 - offset, 7.0) for offset in offsets]
    north_cluster = [(30 + gap_km / KM_PER_DEGREE + offset, 7.0) for offset in offsets]
    assert len(set(area_ids(spark, south_cluster + north_cluster))) == areas
