"""Cluster stations by their daily flow profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, when

from weirline.frames import cached, materialize
from weirline.functions.instants import DAY_US
from weirline.functions.numbers import floor_div
from weirline.operators.readings import flow_rows, compute_median_readings
from weirline.session import run_concurrently
from weirline.sources import stored

SLOTS_PER_DAY = 6
SHARE_COLUMNS = [f"share_{slot}" for slot in range(SLOTS_PER_DAY)]

# A poor initialization can waste a cluster on a few outliers, so keep the best of several runs.
NUM_INITIALIZATIONS = 3


def flow_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster stations with k-means on daily flow profiles, normalized to ignore flow magnitude."""
    profiles = materialize(
        compute_flow_profiles(stored.measurement_history(spark, data_dir))
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(array(SHARE_COLUMNS)))
    kmeans = KMeans(k=clusters, predictionCol="cluster_id", maxIter=100, tol=1e-5)
    with cached(vectors):
        fit_jobs = (
            partial(kmeans.fit, vectors, {kmeans.seed: seed})
            for seed in range(NUM_INITIALIZATIONS)
        )
        best_model = min(
            run_concurrently(spark, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(vectors).drop("features")


def compute_flow_profiles(history: DataFrame) -> DataFrame:
    """Compute each station's median flow per four-hour slot of the UTC day, normalized to sum to 1.

    Only stations with a positive median in every slot are returned.
    """
    medians = compute_median_readings(
        history, ["code", "slot"], _flow_rows_with_slot
    ).filter(col("median") > 0)
    median, slot = col("median"), col("slot")
    shares = (
        (F.max(when(slot == slot_index, median)) / F.sum(median)).alias(name)
        for slot_index, name in enumerate(SHARE_COLUMNS)
    )
    return medians.groupBy("code").agg(*shares).dropna()


def _flow_rows_with_slot(history: DataFrame) -> DataFrame:
    slot = pmod(floor_div(col("at_us"), DAY_US // SLOTS_PER_DAY), lit(SLOTS_PER_DAY))
    return flow_rows(history).withColumn("slot", slot).drop("at_us")
