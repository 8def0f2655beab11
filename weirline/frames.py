"""General-purpose DataFrame helpers."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from weirline.folders import create_temp_folder
from weirline.session import defaults

# Concurrent writers let tasks skip sorting their rows by output partition.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        *(lit(v).alias(name) for name, v in values.items())
    )


def top_n_per_key(
    rows: DataFrame, n: int, keys: list[str], *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so skewed keys are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def evaluate_once(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Predicate pushdown through a plain projection inlines the expression, which would parse each
    message once per condition. Filters on generator output are not pushed down.
    """
    return rows.withColumn(col_name, explode(array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Blocks lost with an executor are recomputed."""
    # Without coalescing, a small cached result keeps all shuffle partitions and writes a file each.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with defaults(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Truncate lineage by writing Parquet to shared storage, which survives executor loss."""
    spark = rows.sparkSession
    table_dir = create_temp_folder(spark) / "rows"
    with defaults(spark, CONCURRENT_WRITER_CONF if partition_by else {}):
        rows.write.partitionBy(*partition_by).parquet(table_dir.path)
    return spark.read.schema(rows.schema).parquet(table_dir.path)
