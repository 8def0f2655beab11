"""An exact similarity join of documents in the metric space of the Jaccard distance.

Pivots divide the documents into Voronoi regions. The triangle inequality says which documents near
a border must also visit another region, and regions are divided again until a task can join them.

Unrelated documents are all at distance 1 from each other, where no window excludes anything. So the
first regions are drawn around pivots that documents reach through their rarest shingles, and only
such a shingle leads to a visit. See ``shingle_prefixes`` for why that loses no link.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from weirline.frames import top_n_per_key, materialize, union_by_name
from weirline.llm import ragged
from weirline.llm.components import connected_components
from weirline.llm.rows import broadcast_if_small, with_unique_key, let, select_texts
from weirline.llm.shingle_prefixes import (
    ShingleConfig,
    find_candidates,
    compute_shingle_stats,
)
from weirline.llm.voronoi import (
    FIRST_LOCAL_BIT,
    NUM_PIVOTS,
    TOLERANCE,
    MAX_SPLIT_RATIO,
    RegionJoin,
)

# A task joins a region, or two shards of one, of this many documents. A long document counts once
# per so many shingles.
MAX_REGION_ROWS = 1024
_SHINGLES_PER_ROW = 1024

# The mask of documents so close to their region's centre that they need not be compared.
_CORE_MASK = 1

# The mask of visitors to the first regions. The bits in between are for those of later splits.
_FIRST_REPLICA_MASK = 1 << (FIRST_LOCAL_BIT - 1)


def near_duplicates(
    docs: DataFrame,
    shingling: ShingleConfig = ShingleConfig(),
    count_links: bool = True,
    region_rows: int = MAX_REGION_ROWS,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    A document's set is its distinct runs of words, with A-Z in lower case, known by 64-bit hashes;
    a text shorter than a run is one shingle. ``component_id`` is the least id that links lead to,
    and ``n_links`` the number of other rows linked directly. A text without words, null included,
    links with nothing. Repeated rows are copies, and null ids come after all others.

    Exact copies are never compared. Counting the links within a crowd of distinct near copies can
    take a comparison per pair, spread over many tasks. Without ``count_links`` there is no
    ``n_links``, and those that are linked to the crowd's most central member need no comparison.
    """
    texts = with_unique_key(select_texts(docs))
    census = compute_shingle_stats(texts, shingling)
    # Empty sets are not copies of each other.
    is_empty = col("n_shingles") == 0
    originals = materialize(
        census.filter(~is_empty)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.min("doc_id").alias("id"),
            count("*").alias("copies"),
        )
    )
    sets, tokens = find_candidates(texts, census, originals, shingling)
    members = _assign_initial_regions(tokens)
    found = materialize(
        self_join_regions(members, sets, shingling, count_links, region_rows)
    )

    roots = connected_components(found.select("key", "root")).withColumnRenamed(
        "node", "key"
    )
    root_ids = originals.select(col("key").alias("root"), col("id").alias("root_id"))
    classes = materialize(
        originals.join(roots.join(root_ids, "root"), "key", "left")
        .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .select(
            "digest",
            coalesce("root_id", "id").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    groups = census.join(classes, "digest", "left").select(
        "doc_id",
        "n_shingles",
        when(is_empty, col("doc_id"))
        .otherwise(col("component_id"))
        .alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def self_join_regions(
    members: DataFrame,
    sets: DataFrame,
    shingling: ShingleConfig,
    count_links: bool,
    region_rows: int,
) -> DataFrame:
    """Join the ``members`` (``region``, ``key``, ``mask``) of every region among themselves.

    Returns rows of ``key``, the ``root`` of a component that it is in, and a number of ``links``,
    to be added up. Regions too large for a task are divided on the cluster; those that pivots
    cannot part are joined shard against shard.
    """
    weight = greatest(col("size") / _SHINGLES_PER_ROW, lit(1.0)).alias("weight")
    members = materialize(members.join(sets.select("key", "copies", weight), "key"))
    tasks, cores = [], []
    for bit in range(1, FIRST_LOCAL_BIT):
        shards = ceil(count("*") * NUM_PIVOTS / region_rows).alias("shards")
        crowds = members.groupBy("region").agg(F.sum("weight").alias("total"), shards)
        crowds = materialize(crowds.filter(col("total") > region_rows))
        crowds = broadcast_if_small(crowds, 256)
        tasks.append(
            members.join(crowds, "region", "anti").select("region", "key", "mask")
        )
        if crowds.isEmpty():
            break
        measured = materialize(
            _add_pivot_distances(members.join(crowds, "region"), sets)
        )
        cells = _assign_pivot_cells(measured, shingling, bit)
        sizes = cells.groupBy("region", "total", "cell").agg(
            F.sum("weight").alias("size")
        )
        pairs_left = F.sum((col("size") / col("total")) ** 2)
        is_parted = (pairs_left <= MAX_SPLIT_RATIO) & (bit < FIRST_LOCAL_BIT - 1)
        verdicts = materialize(
            sizes.groupBy("region").agg(is_parted.alias("is_parted"))
        )
        parted = broadcast_if_small(verdicts.filter("is_parted"), 256)

        dense = _mark_cores(
            measured.join(parted, "region", "anti"), shingling, count_links
        )
        cores.append(dense.filter(col("mask") == _CORE_MASK))
        tasks.append(_shard_pairs(dense, region_rows))
        if parted.isEmpty():
            break
        members = cells.join(parted, "region", "semi")
        members = members.withColumn("region", concat_ws("/", "region", "cell"))
        members = materialize(
            members.select("region", "key", "mask", "copies", "weight")
        )

    def join(rows: pa.Table) -> pa.Table:
        shingles, bounds = ragged.from_lists(rows["shingles"])
        keys, masks, copies, turns = (
            rows[n].to_numpy() for n in ("key", "mask", "copies", "turn")
        )
        region = RegionJoin(shingles.to_numpy(), bounds, copies, shingling)
        order = np.argsort(turns)
        region.join(order, masks[order])
        linked = region.links > 0
        columns = keys[linked], keys[region.roots[linked]], region.links[linked]
        return pa.table(columns, ["key", "root", "links"])

    compared = (
        union_by_name(*tasks)
        .join(sets, "key")
        .withColumn("turn", xxhash64("region", "key"))
        .groupBy("region")
        .applyInArrow(join, "key long, root long, links long")
    )
    return union_by_name(compared, *map(_compute_core_links, cores))


def _assign_initial_regions(tokens: DataFrame) -> DataFrame:
    """Regions around pivots, and the visits that shared prefixes call for.

    Documents get random turns. A document's pivot is the earliest that shares a token with it. Of
    two regions that share a token, the one with the later pivot visits the other.
    """
    pivot = F.min(struct(xxhash64("key").alias("turn"), "key")).alias("pivot")
    earliest = tokens.groupBy("token").agg(pivot, count("*").alias("holders"))
    earliest = materialize(earliest.filter("holders > 1").drop("holders"))
    homes = materialize(
        tokens.join(earliest, "token").groupBy("key").agg(F.min("pivot").alias("home"))
    )
    placed = tokens.join(broadcast_if_small(homes, 64), "key")
    hosts = materialize(placed.select("token", col("home").alias("host")).distinct())
    visits = (
        placed.join(hosts, "token")
        .filter("host < home")
        .select("key", "host")
        .distinct()
    )

    def members(rows: DataFrame, region: str, mask: int) -> DataFrame:
        name = col(f"{region}.key").cast("string").alias("region")
        return rows.select(name, "key", lit(mask).cast("long").alias("mask"))

    return members(homes, "home", 0).union(members(visits, "host", _FIRST_REPLICA_MASK))


def _add_pivot_distances(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """Add every member's ``distances`` to the pivots of its region, shard by shard.

    ``off_centre`` is its distance to the set of shingles that most of the pivots have.
    """
    shards = col("shards")
    shingles = sets.select("key", "shingles")
    in_order = sort_array(collect_list(struct("place", "shingles")))

    def of_majority(ordered: Column) -> Column:
        half = shiftright(size("pivots"), 1)
        return array_distinct(
            F.filter(ordered, lambda one, at: one == get(ordered, at + half))
        )

    pivots = (
        top_n_per_key(
            crowded, NUM_PIVOTS, ["region"], "mask", xxhash64("region", "key"), "key"
        )
        .join(shingles, "key")
        .groupBy("region", shards)
        .agg(in_order["shingles"].alias("pivots"))
        .withColumn("centre", let(sort_array(flatten("pivots")), of_majority))
        .withColumn("shard", explode(sequence(lit(0), shards - 1)))
        .drop("shards")
    )

    def distance(pivot: Column) -> Column:
        common = size(array_intersect(pivot, "shingles"))
        return let(common, lambda n: 1 - n / (size(pivot) + size("shingles") - n))

    crowded = crowded.withColumn("shard", pmod(xxhash64("key"), shards))
    return (
        shingles.join(broadcast_if_small(crowded, 256), "key")
        .join(pivots, ["region", "shard"])
        .withColumn("distances", transform("pivots", distance))
        .withColumn("off_centre", distance(col("centre")))
        .drop("shard", "shards", "pivots", "centre", "shingles")
    )


def _assign_pivot_cells(
    measured: DataFrame, shingling: ShingleConfig, bit: int
) -> DataFrame:
    """Every member in the cell of its nearest pivot, and as a visitor of earlier cells nearby."""
    nearest = array_min("distances")
    home = array_position("distances", nearest) - 1
    in_window = col("distance") <= nearest + 2 * shingling.radius + TOLERANCE
    mark = when(col("cell") == home, 0).otherwise(1 << bit)
    return (
        measured.select("*", posexplode("distances").alias("cell", "distance"))
        .filter((col("cell") <= home) & in_window)
        .withColumn("mask", col("mask").bitwiseOR(mark))
        .drop("distances", "distance")
    )


def _mark_cores(
    measured: DataFrame, shingling: ShingleConfig, count_links: bool
) -> DataFrame:
    """Two members are linked if their distances to the centre add up to at most the radius.

    In a core, that holds for every pair, or at least for each member and the most central one.
    """
    is_member = col("mask") == 0
    own = col("off_centre")
    if not count_links:
        hubs = measured.filter(is_member).groupBy("region").agg(F.min(own).alias("hub"))
        measured = measured.join(
            broadcast_if_small(materialize(hubs), 256), "region", "left"
        )
    partner = own if count_links else col("hub")
    is_core = is_member & (own + partner <= shingling.radius - TOLERANCE)
    return measured.withColumn("mask", when(is_core, _CORE_MASK).otherwise(col("mask")))


def _compute_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("region").agg(
        F.min("key").alias("root"), F.sum("copies").alias("all")
    )
    linked = cores.join(broadcast_if_small(materialize(totals), 256), "region")
    return linked.select("key", "root", (col("all") - col("copies")).alias("links"))


def _shard_pairs(dense: DataFrame, region_rows: int) -> DataFrame:
    """Cut regions into shards of one mask, and make a region of every two that have to meet."""
    needed = least(ceil(F.sum("weight") / region_rows), count("*")).alias("n")
    counts = materialize(dense.groupBy("region", "mask").agg(needed))
    partners = counts.toDF("region", "other_mask", "other_n")
    meetings = materialize(
        counts.join(partners, "region").filter("mask & other_mask = 0")
    )
    own = concat_ws(".", "mask", pmod(xxhash64("key"), "n"))
    other = concat_ws(".", "other_mask", "other_shard")
    pair = concat_ws("+", "region", least(own, other), greatest(own, other))
    side = when(own == other, 0).when(own < other, 1).otherwise(2).cast("long")
    return (
        dense.join(broadcast_if_small(meetings, 256), ["region", "mask"])
        .withColumn("other_shard", explode(sequence(lit(0), col("other_n") - 1)))
        .select(pair.alias("region"), "key", side.alias("mask"))
    )
