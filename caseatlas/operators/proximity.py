"""Single-linkage clustering of geographic points without an all-pairs comparison.

Space is divided into cubes small enough that all points in a cube are linked, as in Gan and Tao,
"DBSCAN Revisited" (2015). Neighbouring cubes are connected if any pair of their points is linked.
Bounding boxes and one sample point per cube resolve most cube pairs. The rest, unless already in
the same connected component, are split into smaller boxes and checked again. Dense cubes are
therefore never compared point by point, and the size of the cube graph is bounded by the Earth's
surface rather than by the data volume.
"""

import operator
from collections.abc import Iterable
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseatlas.functions.positions import EARTH_RADIUS_KM, chord_km, to_cartesian
from caseatlas.operators.components import Components, find_components
from caseatlas.session import ScratchSpace

_AXES = ("x", "y", "z")
# Distances are in cube side lengths. The link radius is just over a cube's diagonal, so it spans at
# most two cubes along each axis.
_LINK_RADIUS = 1.75
# Allows for rounding error at exactly the link radius, and bounds the subdivision depth.
_DISTANCE_TOLERANCE = 1e-11
# A cube's three indices are packed into one integer ID, which supports link radii of 20 m or more.
_STRIDES = (2**42, 2**21, 1)
_MIN_DISTANCE_KM = 0.02
# A box is split into this many slices per axis, or into individual points if it has only a few.
_SPLITS_PER_AXIS = 4
_SMALL_BOX_THRESHOLD = 32


def with_cubes(df: DataFrame, distance_km: float) -> DataFrame:
    """Add Cartesian coordinates ``x``, ``y`` and ``z``, and the ID of the enclosing ``cube``."""
    if distance_km < _MIN_DISTANCE_KM:
        raise ValueError(f"distance_km must be at least {_MIN_DISTANCE_KM}")
    points = df.withColumns(
        to_cartesian(EARTH_RADIUS_KM * _LINK_RADIUS / chord_km(distance_km))
    )
    return points.withColumn(
        "cube", sum(map(operator.mul, map(F.floor, _AXES), _STRIDES))
    )


def find_cube_components(points: DataFrame) -> Components:
    """Find the connected components of cubes with linked points in the output of ``with_cubes``."""
    with ScratchSpace(points.sparkSession) as scratch:
        return _refine_until_resolved(points, scratch)


def _refine_until_resolved(points: DataFrame, scratch: ScratchSpace) -> Components:
    box_points = points.select("cube", *_AXES).withColumn("box", _box_corner(0))
    boxes = _summarise_boxes(box_points, "cube")
    pairs = (
        _prefix_columns(boxes, "a")
        .withColumn("step", F.explode(F.lit(_neighbour_offsets())))
        .join(
            _prefix_columns(boxes, "b"),
            F.col("b_cube") == F.col("a_cube") + F.col("step"),
        )
    )
    components = None
    for depth in count(1):
        candidates = scratch.materialize(
            pairs.filter(_min_box_distance() <= _LINK_RADIUS + _DISTANCE_TOLERANCE / 2)
        )
        edges = candidates.filter(
            _sample_distance() <= _LINK_RADIUS + _DISTANCE_TOLERANCE
        ).select("a_cube", "b_cube")
        components = find_components(
            edges if components is None else edges.union(components.links)
        )
        # Replace cube IDs with component IDs. Pairs within one component need no further checks.
        labelled = components.label(
            components.label(candidates, "a_cube", "a_cube"), "b_cube", "b_cube"
        )
        unresolved = scratch.materialize(
            labelled.filter(F.col("a_cube") != F.col("b_cube"))
        )
        if unresolved.isEmpty():
            return components
        box_points = scratch.materialize(_split_boxes(box_points, unresolved, depth))
        boxes = _summarise_boxes(box_points, "parent")
        pairs = (
            unresolved.select("a_cube", "b_cube", "a_box", "b_box")
            .withColumnsRenamed({"a_box": "a_parent", "b_box": "b_parent"})
            .join(_prefix_columns(boxes, "a"), "a_parent")
            .join(_prefix_columns(boxes, "b"), "b_parent")
        )


def _neighbour_offsets() -> list[int]:
    """Return the ID offsets from a cube to each neighbour with a higher ID."""
    offsets = (
        sum(map(operator.mul, delta, _STRIDES))
        for delta in product(range(-2, 3), repeat=3)
    )
    return [offset for offset in offsets if offset > 0]


def _box_corner(depth: int) -> Column:
    """Return the minimum corner of a point's box after ``depth`` splits, used as the box key."""
    scale = float(_SPLITS_PER_AXIS**depth)
    return F.array(*(F.floor(F.col(axis) * scale) / scale for axis in _AXES))


def _summarise_boxes(box_points: DataFrame, parent_col: str) -> DataFrame:
    """Compute the point count, a sample point and the minimum bounding box for each box."""
    return box_points.groupBy(parent_col, "box").agg(
        F.count("*").alias("size"),
        F.min(F.array(*_AXES)).alias("sample"),
        F.array(*map(F.min, _AXES)).alias("low"),
        F.array(*map(F.max, _AXES)).alias("high"),
    )


def _split_boxes(box_points: DataFrame, unresolved: DataFrame, depth: int) -> DataFrame:
    """Assign each point in an unresolved box to a child ``box`` within its ``parent``."""
    boxes = unresolved.select("a_box", "a_size").union(
        unresolved.select("b_box", "b_size")
    )
    parents = boxes.distinct().toDF("parent", "size")
    child_box = F.when(
        F.col("size") <= _SMALL_BOX_THRESHOLD, F.array(*_AXES)
    ).otherwise(_box_corner(depth))
    points = box_points.select(F.col("box").alias("parent"), *_AXES).join(
        parents, "parent"
    )
    return points.select("parent", child_box.alias("box"), *_AXES)


def _prefix_columns(boxes: DataFrame, prefix: str) -> DataFrame:
    return boxes.toDF(*(f"{prefix}_{name}" for name in boxes.columns))


def _euclidean_norm(values: Iterable[Column]) -> Column:
    return F.sqrt(sum(value * value for value in values))


def _min_box_distance() -> Column:
    """Return a lower bound on the distance from any point in one box to any point in the other."""
    a_low, a_high, b_low, b_high = map(F.col, ("a_low", "a_high", "b_low", "b_high"))
    gaps = (
        F.greatest(a_low[i] - b_high[i], b_low[i] - a_high[i], F.lit(0))
        for i in range(3)
    )
    return _euclidean_norm(gaps)


def _sample_distance() -> Column:
    return _euclidean_norm(
        F.col("a_sample")[i] - F.col("b_sample")[i] for i in range(3)
    )
