"""Readers for Parquet logs and tables at ``<data_dir>/<name>.parquet``, a file or directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from weirline import schemas
from weirline.folders import Folder

_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _read(spark, data_dir, name, schemas.LOG_SCHEMA)


def stream_log(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Stream a log from its earliest file, passing ``options`` to Spark's file source."""
    table = _table_folder(spark, data_dir, name)
    if table.is_file():
        # The file source requires a directory or a glob, so match the single file with a glob.
        table = Folder(spark, data_dir) / f"{{{name}}}.parquet"
    return stream_files(table, **options)


def stream_files(folder: Folder, **options: object) -> DataFrame:
    """Stream the log files under a folder recursively, regardless of file age."""
    reader = folder.spark.readStream.schema(schemas.LOG_SCHEMA).options(**options)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
        folder.path
    )


def file_id() -> Column:
    """Identify a row's source file by a hash of its path, size and modification time."""
    return expr(_FILE_ID_EXPR).alias("file_id")


def collect_file_ids(df: DataFrame) -> list[int]:
    """Collect the distinct ``file_id`` values. The result is no larger than Spark's file listing."""
    return df.agg(collect_set("file_id")).first()[0]


def exclude_files(log: DataFrame, file_ids: Sequence[int]) -> DataFrame:
    """Exclude the given files from a log. Spark prunes them without opening them."""
    id_literals = ", ".join(f"{excluded_id}L" for excluded_id in file_ids)
    return log.filter(f"{_FILE_ID_EXPR} NOT IN ({id_literals})") if file_ids else log


def get_table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    return _table_folder(spark, data_dir, name).size()


def measurement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, schemas.MEASUREMENT_LOG)


def registry_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, schemas.REGISTRY_LOG)


def balance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, schemas.BALANCE_LOG)


def measurement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, schemas.MEASUREMENT_HISTORY, schemas.HISTORY_SCHEMA)


def reading_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, schemas.READING_REVIEWS, schemas.REVIEW_SCHEMA)


def broker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, schemas.BROKER_RECORDS, schemas.BROKER_RECORD_SCHEMA)


def _table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, data_dir) / f"{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(_table_folder(spark, data_dir, name).path)
