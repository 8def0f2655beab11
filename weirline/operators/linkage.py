"""Single-linkage clustering of stations by distance.

Station pairs are never enumerated. All stations in a grid cell are within the distance threshold of
each other, so cells serve as graph nodes and the graph size is bounded by the Earth's surface area,
regardless of station count. Each ``group``, such as a day, is clustered independently.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    shiftright,
    struct,
)

from weirline.frames import top_n_per_key, materialize
from weirline.functions import geo
from weirline.operators.skew import Slices, salted_lookup_join

# Maximum points sampled per bounding box. Larger boxes are subdivided if samples are inconclusive.
MAX_LISTED_POINTS = 32
SMALLEST_BOX_M = 1e-7

# Initial tile side length and its growth per pass, in bits of a cell index.
FIRST_TILE_BITS = 5
TILE_GROWTH_BITS = 4

_BLOCK_CELLS = 8


def cluster_single_linkage(
    stations: DataFrame, max_distance_m: float, group: Sequence[str] = ()
) -> DataFrame:
    """Label each station with ``cluster_code`` (its cluster's lowest code) and ``cluster_size``."""
    chord = geo.arc_to_chord(max_distance_m)
    # Keep the cell diagonal just below the distance threshold.
    side = chord / math.sqrt(3) * (1 - 1e-9)
    if 2 * geo.EARTH_RADIUS_M / side >= 2**geo.AXIS_BITS:
        raise ValueError(f"a reach of {max_distance_m} m is too short for the grid")
    node = geo.z_order(geo.point_to_cell(col("point"), side))
    stations = materialize(stations.select(*group, "code", "point", node.alias("node")))

    cells = stations.groupBy(*group, "node").agg(
        F.min("code").alias("cluster_code"), count("*").alias("cluster_size")
    )
    labels = _label_components(
        cells, _find_cell_links(stations, chord, side, group), group
    )
    slices = Slices.find(stations, keys=[*group, "node"])
    return salted_lookup_join(stations, labels, slices, spread_by="code").drop(
        "node", "point"
    )


def _find_cell_links(
    stations: DataFrame, chord: float, side: float, group: Sequence[str]
) -> DataFrame:
    """Return edges (``a``, ``b``) between cells that have stations within ``chord`` of each other.

    A box pair is pruned if its bounds are too far apart, and linked if two sampled points are in
    range. Only pairs with a dense box can stay unresolved, and the next pass subdivides them.
    """
    points = stations.select(*group, "node", "point").distinct()
    pairs = _find_candidate_box_pairs(
        _build_bounding_boxes(points, side, group), chord, side, group
    )
    edges, ambiguous = _compare_box_pairs(pairs, chord, group)
    while side > SMALLEST_BOX_M and not ambiguous.isEmpty():
        side /= 4
        unresolved = ambiguous.join(edges, edges.columns, "anti")
        nodes = ambiguous.select(*group, explode(array("a", "b")).alias("node"))
        child_boxes = _build_bounding_boxes(
            points.join(nodes, nodes.columns, "semi"), side, group
        )
        new_edges, ambiguous = _compare_box_pairs(
            _refine_cell_pairs(unresolved, child_boxes, group), chord, group
        )
        edges = edges.union(new_edges.distinct())
    if side > SMALLEST_BOX_M:
        return edges
    # The grid is at its finest resolution, so compare all points of the remaining box pairs.
    cell_points = points.select(
        *group, "node", geo.point_to_cell(col("point"), side), "point"
    )
    for endpoint in "ab":
        join_keys = [*group, endpoint, f"cell_{endpoint}"]
        ambiguous = ambiguous.join(
            cell_points.toDF(*join_keys, f"spot_{endpoint}"), join_keys
        )
    close_pairs = ambiguous.filter(
        geo.chord_distance(col("spot_a"), col("spot_b")) <= chord
    )
    return edges.union(close_pairs.select(edges.columns).distinct())


def _compare_box_pairs(
    pairs: DataFrame, chord: float, group: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the confirmed edges, and the nodes and cells of the ambiguous box pairs."""
    a, b = col("box_a"), col("box_b")
    is_linked = exists(
        a.spots, lambda p: exists(b.spots, lambda q: geo.chord_distance(p, q) <= chord)
    )
    compared = materialize(
        pairs.filter(geo.min_box_distance(a, b) <= chord).select(
            *group,
            a.node.alias("a"),
            b.node.alias("b"),
            a.cell.alias("cell_a"),
            b.cell.alias("cell_b"),
            is_linked.alias("linked"),
            (greatest(a.size, b.size) > MAX_LISTED_POINTS).alias("crowded"),
        )
    )
    edges = compared.filter("linked").select(*group, "a", "b")
    return edges, compared.filter("crowded AND NOT linked")


def _build_bounding_boxes(
    points: DataFrame, side: float, group: Sequence[str]
) -> DataFrame:
    """Build one ``box`` per occupied cell, with its point count, bounds and a sample of points."""
    point = col("point")
    keys = [*group, "node", "cell"]
    cell_points = points.withColumn("cell", geo.point_to_cell(point, side))
    bounds = cell_points.groupBy(keys).agg(
        count("*").alias("size"), *geo.bounding_box_aggregates(point)
    )
    sampled = top_n_per_key(cell_points, MAX_LISTED_POINTS, keys, F.hash(point))
    cell_samples = sampled.groupBy(keys).agg(collect_list(point).alias("spots"))
    box = struct("node", "cell", "size", "low", "high", "spots")
    return bounds.join(cell_samples, keys).select(*group, box.alias("box"))


def _find_candidate_box_pairs(
    boxes: DataFrame, chord: float, side: float, group: Sequence[str]
) -> DataFrame:
    """Find (``box_a``, ``box_b``) pairs that may be in range by joining on blocks of cells."""
    box = col("box")
    block_side = _BLOCK_CELLS * side
    blocks = explode(
        geo.cells_within_distance(box.low, chord, block_side, up_to=box.high)
    )
    a = boxes.select(*group, box.alias("box_a"), blocks.alias("block"))
    b = boxes.select(
        *group,
        box.alias("box_b"),
        geo.point_to_cell(box.low, block_side).alias("block"),
    )
    return a.join(b, [*group, "block"]).filter(col("box_a.node") < col("box_b.node"))


def _refine_cell_pairs(
    cell_pairs: DataFrame, child_boxes: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Pair the quarter-width child boxes of ``cell_a`` with those of ``cell_b``."""
    by_parent = child_boxes.select(*group, geo.parent_cell(col("box.cell"), 2), "box")
    return cell_pairs.join(
        by_parent.toDF(*group, "cell_a", "box_a"), [*group, "cell_a"]
    ).join(by_parent.toDF(*group, "cell_b", "box_b"), [*group, "cell_b"])


def _label_components(
    nodes: DataFrame,
    edges: DataFrame,
    group: Sequence[str],
    tile_bits: int = FIRST_TILE_BITS,
) -> DataFrame:
    """Label each node with its component's minimum ``cluster_code`` and total ``cluster_size``.

    Each connected component within a tile is contracted to one node. The remaining small graph of
    cross-tile edges is labelled recursively with larger tiles. Tile geometry bounds each task's
    input, and the number of passes is independent of the graph's diameter.
    """
    tile_a, tile_b = (
        shiftright(endpoint, 3 * min(tile_bits, geo.AXIS_BITS)) for endpoint in "ab"
    )
    local_edges = edges.filter(tile_a == tile_b)
    cross_edges = edges.filter(tile_a != tile_b)
    roots = materialize(
        _find_roots_per_tile(local_edges.withColumn("tile", tile_a), group)
    )
    with_roots = _relabel(nodes.withColumn("root", col("node")), "root", roots, group)
    components = with_roots.groupBy(*group, col("root").alias("node")).agg(
        F.min("cluster_code").alias("cluster_code"),
        F.sum("cluster_size").alias("cluster_size"),
    )
    if not cross_edges.isEmpty():
        cross_edges = _relabel(
            _relabel(cross_edges, "a", roots, group), "b", roots, group
        )
        remaining_edges = materialize(cross_edges.distinct())
        components = _label_components(
            components, remaining_edges, group, tile_bits + TILE_GROWTH_BITS
        )
    members = with_roots.select(*group, "node", "root")
    return members.join(
        components.withColumnRenamed("node", "root"), [*group, "root"]
    ).drop("root")


def _find_roots_per_tile(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node reachable within its tile."""

    def find_roots(tile: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([tile["a"], tile["b"]]), return_inverse=True
        )
        (a, b), root = np.split(endpoints, 2), np.arange(len(nodes))
        while (root[a] != root[b]).any():
            # Union-find: attach each root to its smallest adjacent root, then compress paths.
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        keys = {name: pa.repeat(tile[name][0], len(nodes)) for name in group}
        return pa.table(keys | {"node": nodes, "root": nodes[root]})

    schema = edges.select(*group, col("a").alias("node"), col("b").alias("root")).schema
    return edges.groupBy(*group, "tile").applyInArrow(find_roots, schema)


def _relabel(
    df: DataFrame, node_col: str, roots: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots."""
    joined = df.join(roots.toDF(*group, node_col, "_root"), [*group, node_col], "left")
    return joined.withColumn(node_col, coalesce("_root", node_col)).drop("_root")
