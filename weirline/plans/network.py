"""Geospatial jobs for the station network: grids, neighbours, clusters and alert areas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from weirline.frames import evaluate_once, materialize
from weirline.functions.instants import date_from_epoch_ms, date_from_epoch_us
from weirline.functions.numbers import wrap_int32
from weirline.operators.balances import totals_aggregates, with_totals
from weirline.operators.decoding import (
    by_record_key,
    flow_records,
    decode_high_ph_records,
)
from weirline.operators.linkage import cluster_single_linkage
from weirline.operators.neighbours import find_nearest_neighbours, find_pairs_within
from weirline.operators.readings import flow_rows
from weirline.operators.registry import get_located_stations
from weirline.sources import stored


def balance_map_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 4
) -> DataFrame:
    """Aggregate station flow balances by grid cell (default 0.25 degrees) for an overview map."""
    deltas = with_totals(flow_records(stored.measurement_log(spark, data_dir)))
    cell_row, cell_col = (
        floor(col(name) * cells_per_degree).cast("int") for name in ("lat", "lon")
    )
    return (
        deltas.groupBy("code")
        .agg(*totals_aggregates())
        .join(get_located_stations(stored.registry_log(spark, data_dir)), "code")
        .groupBy(cell_row.alias("cell_row"), cell_col.alias("cell_col"))
        .agg(
            F.count("*").alias("stations"),
            F.sum("records").alias("records"),
            F.sum(wrap_int32(col("total"))).alias("measuring"),
        )
    )


def nearest_stations(
    spark: SparkSession, data_dir: str, count: int = 3, reach_m: float = 10_000.0
) -> DataFrame:
    """Find each station's ``count`` nearest neighbours within ``reach_m``, as fallbacks if it fails."""
    return find_nearest_neighbours(
        get_located_stations(stored.registry_log(spark, data_dir)), count, reach_m
    )


def station_clusters(
    spark: SparkSession, data_dir: str, reach_m: float = 5_000.0
) -> DataFrame:
    """Cluster stations by single linkage, connecting neighbours at most ``reach_m`` metres apart."""
    return cluster_single_linkage(
        get_located_stations(stored.registry_log(spark, data_dir)), reach_m
    )


def high_ph_areas(
    spark: SparkSession, data_dir: str, reach_m: float = 10_000.0
) -> DataFrame:
    """Cluster each day's high-pH stations into connected areas, one per incident."""
    alerts = by_record_key(
        decode_high_ph_records(stored.measurement_log(spark, data_dir))
    )
    affected_stations = (
        alerts.filter(col("epoch_ms").isNotNull())
        .select(date_from_epoch_ms(col("epoch_ms")).alias("measured_on"), "code")
        .distinct()
        .join(get_located_stations(stored.registry_log(spark, data_dir)), "code")
    )
    areas = cluster_single_linkage(affected_stations, reach_m, group=["measured_on"])
    return areas.withColumnsRenamed(
        {"cluster_code": "area_code", "cluster_size": "area_stations"}
    )


def neighbour_flow_correlation(
    spark: SparkSession, data_dir: str, reach_m: float = 5_000.0, min_days: int = 7
) -> DataFrame:
    """Compute the Pearson correlation of daily mean flows between neighbouring stations.

    A station that correlates with none of its neighbours probably has a faulty sensor.
    """
    # Clamp to [min, max] so floating-point error cannot make a constant flow's mean vary by day.
    clamped_mean = least(
        greatest(avg("measuring"), F.min("measuring")), F.max("measuring")
    )
    daily_flows = map_from_entries(collect_list(struct("day", "flow")))
    stations = materialize(
        flow_rows(stored.measurement_history(spark, data_dir))
        .distinct()
        .groupBy("code", date_from_epoch_us(col("at_us")).alias("day"))
        .agg(clamped_mean.alias("flow"))
        .groupBy("code")
        .agg(daily_flows.alias("flows"))
        .filter(size("flows") >= min_days)
        .join(get_located_stations(stored.registry_log(spark, data_dir)), "code")
        .select("code", "point", "flows")
    )
    # Each station row holds a map of its daily flows, so correlating a pair needs no extra shuffle.
    zipped_flows = map_values(
        map_zip_with("flows_a", "flows_b", lambda _, a, b: array(a, b))
    )
    common_days = F.filter(
        zipped_flows, lambda day: day[0].isNotNull() & day[1].isNotNull()
    )
    days = col("days")
    flows_a = transform(days, lambda day: day[0])
    flows_b = transform(days, lambda day: day[1])
    means = array(_array_sum(flows_a) / size(days), _array_sum(flows_b) / size(days))
    pairs = evaluate_once(find_pairs_within(stations, reach_m), "days", common_days)
    pairs = evaluate_once(pairs.filter(size(days) >= max(min_days, 1)), "means", means)

    def comoment(i: int, j: int) -> Column:
        mean = col("means")
        return _array_sum(
            transform(days, lambda day: (day[i] - mean[i]) * (day[j] - mean[j]))
        )

    varies_a, varies_b = (
        array_min(flows) < array_max(flows) for flows in (flows_a, flows_b)
    )
    pearson = try_divide(comoment(0, 1), sqrt(comoment(0, 0)) * sqrt(comoment(1, 1)))
    return pairs.select(
        "code_a",
        "code_b",
        size(days).cast("bigint").alias("common_days"),
        when(varies_a & varies_b, pearson).alias("correlation"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
