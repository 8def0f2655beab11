"""Readers for corpus tables. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "documents").select(*DOCUMENT_COLUMNS)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "labels").select("doc_id", "quality", "toxic")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "pages").select("page_id", "url", "html")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
