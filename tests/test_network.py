"""Test neighbour search and clustering on geospatial edge cases against all-pairs reference SQL."""

import math
import random

import pytest

from tests.support import (
    assert_matches_sql,
    make_measurement,
    make_registration,
    rows,
    write_tables,
)
from weirline.operators import linkage
from weirline.plans import network, network_sql

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def write_network(directory, points: list[tuple[float, float]]) -> str:
    rng = random.Random(2)
    codes = [f"S{number}" for number in rng.sample(range(len(points)), len(points))]
    registry = [
        make_registration(n, codes[n], *map(repr, point))
        for n, point in enumerate(points)
    ]
    alerts = [
        make_measurement(n, code, 8, "pH", f"2024-04-0{rng.choice('1112')}T10:00:00Z")
        for n, code in enumerate(codes)
    ]
    return write_tables(directory, registry_log=registry, measurement_log=alerts)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    uniform = random.Random(4).uniform
    points = [
        *[(50.0, 8.0)] * 60,
        *((50 + uniform(0, 1e-4), 8.03 + uniform(0, 1e-4)) for _ in range(80)),
        *((50 + uniform(-0.3, 0.3), 8 + uniform(-0.4, 0.4)) for _ in range(80)),
        *((uniform(-0.2, 0.2), sign * uniform(179.9, 180)) for sign in (-1, 1) * 20),
        *((sign * uniform(89.85, 90), uniform(-180, 180)) for sign in (-1, 1) * 25),
        *[
            (90.0, 10.0),
            (90.0, -70.0),
            (0.0, 180.0),
            (0.0, -180.0),
            (0.0, 0.0),
            (-0.0, -0.0),
        ],
    ]
    return write_network(tmp_path_factory.mktemp("awkward"), points)


@pytest.mark.parametrize(
    "job, sql",
    [
        (network.nearest_stations, network_sql.NEAREST_STATIONS),
        (network.station_clusters, network_sql.STATION_CLUSTERS),
        (network.high_ph_areas, network_sql.HIGH_PH_AREAS),
    ],
    ids=["nearest", "clusters", "areas"],
)
def test_handles_dense_clusters_poles_and_antimeridian(
    spark, awkward_dir, tiny_slices, job, sql
):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


def test_station_chain_around_equator_forms_one_cluster(spark, tmp_path):
    equator_points = [(0.0, step * 0.04 - 180) for step in range(9000)]
    clusters_df = network.station_clusters(
        spark, write_network(tmp_path, equator_points)
    )
    assert rows(clusters_df.groupBy("cluster_code", "cluster_size").count()) == [
        ("S0", 9000, 9000)
    ]


@pytest.mark.parametrize("bridge_m, sizes", [(4999.9, [1001]), (5000.1, [500, 501])])
@pytest.mark.parametrize("finest_m", [linkage.SMALLEST_BOX_M, 1000])
def test_single_pair_within_threshold_merges_clusters(
    spark, tmp_path, monkeypatch, bridge_m, sizes, finest_m
):
    monkeypatch.setattr(linkage, "SMALLEST_BOX_M", finest_m)

    def to_lat_lon(along_m: float, across_m: float) -> tuple[float, float]:
        scale = math.sqrt(2) * METRES_PER_DEGREE
        return (along_m + across_m) / scale, (along_m - across_m) / scale

    line_points = [
        to_lat_lon(4 * step, across_m) for step in range(500) for across_m in (0, 5001)
    ]
    data_dir = write_network(tmp_path, [*line_points, to_lat_lon(1000, bridge_m)])
    clusters_df = (
        network.station_clusters(spark, data_dir).groupBy("cluster_code").count()
    )
    assert sorted(size for _, size in rows(clusters_df)) == sizes
