"""Find each city's k nearest sources at any distance, without a cross join.

Sources are counted in a 3D grid that is refined on each iteration. Each cell's bounding box and source count
bound the distance to a city's k-th nearest source, and cells beyond that bound are pruned. Only dense cells are
subdivided, so a city joins to just a few small cells, whether it is inside a dense cluster or far from one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    great_circle_km,
    has_valid_coordinates,
)
from airshed.operators.skew import LookupTable
from airshed.runtime import checkpoint

SPLITS_PER_AXIS = 4
SMALL_CUBE_SOURCES = 64
MAX_DEPTH = 18  # Cells are less than a millimetre wide at this depth.
TIE_TOLERANCE_KM = 1e-5  # Exceeds the error from rounding to six decimals.

LOCATION_KEY = ["latitude", "longitude"]
AXES = ("x", "y", "z")


def _cube(depth: int) -> Column:
    cell_size_km = 2 * (EARTH_RADIUS_KM + 1) / SPLITS_PER_AXIS**depth
    return F.xxhash64(
        F.lit(depth),
        *(F.floor((F.col(axis) + EARTH_RADIUS_KM) / cell_size_km) for axis in AXES),
    )


def _build_grid_cells(sources: DataFrame, depth: int) -> DataFrame:
    """Return the grid cells at ``depth``, each with its ``parent``, source count and bounding box."""
    bounding_box = (
        F.expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for axis in AXES
        for agg_name in ("min", "max")
    )
    by_cell = sources.groupBy(
        _cube(depth - 1).alias("parent"), _cube(depth).alias("cube")
    )
    return by_cell.agg(F.count("*").alias("n_sources"), *bounding_box)


def _chord_length(offset_template: str) -> Column:
    return F.sqrt(sum(F.expr(offset_template.format(axis)) ** 2 for axis in AXES))


def _prune_cells(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the (location, cell) pairs whose cell may contain one of the location's k nearest sources."""
    min_distance = _chord_length("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    max_distance = _chord_length("greatest({0} - min_{0}, max_{0} - {0})")
    location_window = Window.partitionBy(LOCATION_KEY)
    return (
        pairs.withColumns({"near": min_distance, "far": max_distance})
        .select(*LOCATION_KEY, *AXES, "bound", "cube", "n_sources", "near", "far")
        .withColumn(
            "suffices", F.sum("n_sources").over(location_window.orderBy("far")) >= k
        )
        .withColumn(
            "bound",
            F.least(
                "bound",
                F.min(F.when(F.col("suffices"), F.col("far"))).over(location_window),
            ),
        )
        .filter(F.col("near") <= F.col("bound") + TIE_TOLERANCE_KM)
    )


def _first(df: DataFrame, k: int, per: list[str], *order_by: Column | str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(per).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k).drop("place")


def find_candidate_sources(
    locations: DataFrame, sources: DataFrame, k: int
) -> DataFrame:
    """Return a superset of each location's k nearest sources, with ``distance_km``."""
    cartesian_cols = cartesian_km(*LOCATION_KEY)
    sources = checkpoint(
        _first(sources, k, LOCATION_KEY, "source").withColumns(cartesian_cols)
    )
    frontier = locations.withColumns(cartesian_cols).withColumns(
        {"cube": _cube(0), "bound": F.lit(1e9)}
    )
    leaf_cells = []
    for depth in range(1, MAX_DEPTH + 1):
        parents = frontier.select(
            *LOCATION_KEY, *AXES, "bound", F.col("cube").alias("parent")
        )
        candidate_cells = checkpoint(
            _prune_cells(
                LookupTable(_build_grid_cells(sources, depth)).join(
                    parents, ["parent"]
                ),
                k,
            )
        )
        is_leaf = (F.col("n_sources") <= SMALL_CUBE_SOURCES) | F.lit(depth == MAX_DEPTH)
        leaf_cells.append(candidate_cells.filter(is_leaf).select(*LOCATION_KEY, "cube"))
        frontier = candidate_cells.filter(~is_leaf)
        if frontier.isEmpty():
            break
    source_cell_ids = F.explode(
        F.array(*map(_cube, range(1, len(leaf_cells) + 1)))
    ).alias("cube")
    sources_by_cell = sources.select(
        source_cell_ids,
        "source",
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
    )
    pairs = LookupTable(sources_by_cell).join(
        reduce(DataFrame.union, leaf_cells), ["cube"]
    )
    return pairs.select(
        *LOCATION_KEY,
        "source",
        great_circle_km("_lat", "_lon", *LOCATION_KEY).alias("distance_km"),
    )


def _select_k_nearest(candidates: DataFrame, k: int, per: list[str]) -> DataFrame:
    return _first(candidates, k, per, F.round("distance_km", 6), "source")


def find_nearest_sources_for_points(
    points: DataFrame, cities: DataFrame, k: int
) -> DataFrame:
    """Join each point with valid coordinates to up to k nearest cities, adding ``source`` and ``distance_km``.

    Distances are compared at six decimals, with ties broken by ascending name. Co-located points share one search.
    """
    if k < 1:
        raise ValueError("At least one source must be asked for.")
    valid_points = points.filter(has_valid_coordinates())
    sources = cities.selectExpr("city AS source", *LOCATION_KEY).filter(
        has_valid_coordinates()
    )
    candidates = find_candidate_sources(
        valid_points.select(LOCATION_KEY).distinct(), sources, k
    )
    return LookupTable(_select_k_nearest(candidates, k, LOCATION_KEY)).join(
        valid_points, LOCATION_KEY
    )


def find_nearest_sources(cities: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """Return up to k nearest ``sources`` per ``city`` with valid coordinates, as ``source`` and ``distance_km``.

    Searches for k + 1 sources because a city may match itself, and self-matches are excluded.
    """
    if k < 1:
        raise ValueError("At least one source must be asked for.")
    candidates = find_nearest_sources_for_points(
        cities.select("city", *LOCATION_KEY), sources, k + 1
    ).filter("city != source")
    return _select_k_nearest(candidates, k, ["city"]).select(
        "city", "source", "distance_km"
    )
