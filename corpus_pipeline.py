"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables.
Each stage's output is written to Parquet and read back as the next stage's input. Filtering stages
return only the ``documents`` columns. They filter by row rather than by ID, so null and duplicate
IDs are safe. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline.frames import materialize
from weirline.llm import jobs, tables
from weirline.llm.jaccard_join import near_duplicates
from weirline.llm.quality_rules import apply_quality_rules
from weirline.llm.rows import broadcast_if_small, with_unique_key
from weirline.llm.toxicity import score_toxicity


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return _drop_rejected(docs, lambda df: apply_quality_rules(df).filter("not kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model fit on the labels table. Empty texts are kept."""
    model = jobs.toxicity_model(spark, sf_dir)
    return _drop_rejected(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 1")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. All empty texts are kept."""
    is_duplicate = col("doc_id") != col("component_id")
    return _drop_rejected(
        docs, lambda df: near_duplicates(df, count_links=False).filter(is_duplicate)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, one row per chunk. Empty text yields only the end token."""
    return jobs.sequence_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _drop_rejected(
    docs: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop the rows returned by ``find_rejected``, which receives surrogate keys as ``doc_id``."""
    keyed_df = with_unique_key(docs.select(*tables.DOCUMENT_COLUMNS))
    rejected_df = find_rejected(keyed_df.withColumn("doc_id", col("key")))
    rejected_df = materialize(rejected_df.select(col("doc_id").alias("key")))
    return keyed_df.join(broadcast_if_small(rejected_df, 32), "key", "anti").drop("key")
