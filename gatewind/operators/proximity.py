"""Geospatial radius search and distance-based clustering."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor
from pyspark.sql.types import StructType

from gatewind.functions.geo import (
    EARTH_RADIUS_KM,
    chord_length,
    haversine_km,
    unit_vector,
)

_AXES = ("x", "y", "z")


def neighbours(
    locations: DataFrame, candidates: DataFrame, id_col: str, radius_km: float
) -> DataFrame:
    """Pair each location with every `neighbour` within the radius, excluding itself, and add `distance_km`.

    Both inputs need `lat`, `lon` and the column named by `id_col`. Points are bucketed into a 3D grid with cells
    as wide as the radius, so a location is compared only with candidates in the same or adjacent cells.
    """
    cell_size = chord_length(radius_km)
    cell_coords = {
        axis: floor(coord / cell_size)
        for axis, coord in unit_vector("lat", "lon").items()
    }
    offsets = ", ".join(
        f"({x} AS dx, {y} AS dy, {z} AS dz)"
        for x, y, z in itertools.product((-1, 0, 1), repeat=3)
    )
    search_cells = (
        locations.withColumns(cell_coords)
        .selectExpr("*", f"inline(array({offsets}))")
        .selectExpr(
            id_col, "lat", "lon", *(f"{axis} + d{axis} AS {axis}" for axis in _AXES)
        )
    )
    candidate_cells = candidates.withColumns(cell_coords).withColumnsRenamed(
        {id_col: "neighbour", "lat": "its_lat", "lon": "its_lon"}
    )
    return (
        search_cells.join(candidate_cells, list(_AXES))
        .select(
            id_col,
            "neighbour",
            haversine_km("lat", "lon", "its_lat", "its_lon").alias("distance_km"),
        )
        .filter(f"{id_col} != neighbour AND distance_km <= {radius_km}")
    )


def cluster_by_distance(
    locations: DataFrame, group_cols: Sequence[str], id_col: str, radius_km: float
) -> DataFrame:
    """Cluster each group into regions: the connected components formed by linking locations within the radius.

    Returns `group_cols`, `id_col`, the region's smallest ID as `region_id`, and `region_size`. Each group
    is flood-filled in one task without materializing its edges, so its size must be bounded by a dimension,
    such as one row per airport. The number of groups is not limited.
    """
    min_cosine = math.cos(radius_km / EARTH_RADIUS_KM)
    keys_df = locations.select(*group_cols, id_col)
    schema = (
        StructType([*keys_df.schema])
        .add("region_id", "string")
        .add("region_size", "long")
    )

    def assign_regions(group: pa.Table) -> pa.Table:
        group = group.sort_by(id_col)
        points = np.column_stack([group[axis].to_numpy() for axis in _AXES])
        labels = np.empty(len(points), dtype=np.int64)
        unvisited = np.arange(len(points))
        while unvisited.size:
            seed = unvisited[0]
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            while frontier:
                point_idx = frontier.pop()
                labels[point_idx] = seed
                is_within_radius = points[unvisited] @ points[point_idx] >= min_cosine
                frontier.extend(unvisited[is_within_radius])
                unvisited = unvisited[~is_within_radius]
        labelled_group = group.drop_columns(list(_AXES)).append_column(
            "region_id", group[id_col].take(labels)
        )
        return labelled_group.append_column(
            "region_size", pa.array(np.bincount(labels)[labels])
        )

    points = locations.withColumns(unit_vector("lat", "lon")).select(
        *keys_df.columns, *_AXES
    )
    return points.groupBy(*group_cols).applyInArrow(assign_regions, schema)
