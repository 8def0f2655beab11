"""Exact neighbour searches on the globe. Stations are rows with a ``code`` and a ``point``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from weirline.frames import top_n_per_key, materialize
from weirline.functions import geo
from weirline.operators.skew import Slices, blocked_join, salted_lookup_join

# Distances that round to the same millimetre are ties, so pad the search radius to include them.
_TOLERANCE_M = 0.002


def find_pairs_within(stations: DataFrame, max_distance_m: float) -> DataFrame:
    """Return pairs ``code_a`` < ``code_b`` within ``max_distance_m``, with all columns of both."""
    side, point = 4 * max_distance_m, col("point")

    def build_join_input(suffix: str, cell: Column) -> DataFrame:
        columns = (col(name).alias(f"{name}_{suffix}") for name in stations.columns)
        return stations.select(*columns, cell.alias("cell"))

    a = build_join_input(
        "a", explode(geo.cells_within_distance(point, max_distance_m, side))
    )
    b = build_join_input("b", geo.point_to_cell(point, side))
    is_in_range = (
        geo.great_circle_distance(col("point_a"), col("point_b")) <= max_distance_m
    )
    pairs = blocked_join(a, b, "cell", ids=("code_a", "code_b"))
    return pairs.filter((col("code_a") < col("code_b")) & is_in_range)


def find_nearest_neighbours(
    stations: DataFrame, k: int, max_distance_m: float
) -> DataFrame:
    """Return each station's ``k`` nearest neighbours in range: place, neighbour and distance_m.

    Ties at millimetre precision go to the smaller code. Cost stays linear in dense areas:
    co-located stations share one search, and each search adapts its grid to the local density.
    """
    stations = materialize(stations.select("code", "point"))
    # Fetch k + 1 neighbours because each station is removed from its own results.
    nearest_per_point = _find_nearest_per_point(
        _select_neighbour_candidates(stations, k + 1, max_distance_m),
        k + 1,
        max_distance_m,
    )
    joined = salted_lookup_join(
        stations, nearest_per_point, Slices.find(stations, keys=["point"]), "code"
    )
    neighbours = F.slice(
        F.filter("nearest", lambda other: other.neighbour != col("code")), 1, k
    )
    return joined.select("code", posexplode(neighbours)).select(
        "code", (col("pos") + 1).alias("place"), "col.neighbour", "col.distance_m"
    )


def _select_neighbour_candidates(
    stations: DataFrame, k: int, max_distance_m: float
) -> DataFrame:
    """Select the ``k`` smallest codes at each point, since only these can be nearest neighbours.

    The first gets a search ``radius`` guaranteed to contain the point's nearest neighbours. Any
    ``k`` stations give an upper bound, and those adjacent on the Z-order curve give a tight one.
    Its ``level`` is the finest grid whose cell width is at least twice that radius.
    """
    point = col("point")
    fine_cell = geo.point_to_cell(point, 2 * max_distance_m / 2**geo.AXIS_BITS)
    indexed = stations.withColumns(
        {
            "block": geo.parent_cell(fine_cell, geo.AXIS_BITS),
            "curve": geo.z_order(fine_cell),
        }
    )
    slices = Slices.find(indexed, keys=["block"], order=["curve"])
    z_order_window = Window.partitionBy("block", "slice").orderBy("curve")
    chords = array_sort(
        transform("nearby", lambda other: geo.chord_distance(point, other))
    )
    radius = least(get(chords, k - 1) + _TOLERANCE_M, lit(max_distance_m))
    return materialize(
        slices.assign(top_n_per_key(indexed, k, ["point"], "code"), "slice")
        .withColumn(
            "nearby", collect_list(point).over(z_order_window.rowsBetween(-k, k))
        )
        .select("code", point, when(col("place") == 1, radius).alias("radius"))
        .withColumn(
            "level", floor(log(4.0, max_distance_m / col("radius"))).cast("int")
        )
    )


def _find_nearest_per_point(
    candidates: DataFrame, k: int, max_distance_m: float
) -> DataFrame:
    """Return each ``point`` with a sorted array of ``nearest`` stations, including those at it."""
    point, radius = col("point"), col("radius")
    side = 2 * max_distance_m / F.pow(4.0, col("level"))
    levels = candidates.agg(collect_set("level")).first()[0] or [0]
    queries = candidates.filter(radius.isNotNull()).select(
        point.alias("spot"),
        radius,
        "level",
        explode(geo.cells_within_distance(point, radius, side)).alias("cell"),
    )
    grid_index = candidates.select("code", point, explode(lit(levels)).alias("level"))
    grid_index = grid_index.withColumn("cell", geo.point_to_cell(point, side))
    distance = geo.great_circle_distance(col("spot"), point)
    neighbour = struct(
        floor(distance * 1000 + 0.5).alias("millimetres"),
        col("code").alias("neighbour"),
        distance.alias("distance_m"),
    )
    matches = (
        salted_lookup_join(
            grid_index, queries, Slices.find(grid_index, keys=["level", "cell"]), "code"
        )
        .filter(
            (geo.chord_distance(col("spot"), point) <= radius)
            & (distance <= max_distance_m)
        )
        .select(col("spot").alias("point"), neighbour.alias("found"))
    )
    nearest = top_n_per_key(matches, k, ["point"], "found")
    return nearest.groupBy(point).agg(
        sort_array(collect_list("found")).alias("nearest")
    )
