"""Filter out log records that were already processed. Later files may contain lower offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def unseen(log: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the records whose ``log_offset`` is not in ``seen``.

    An offset-only scan finds the range of new records, so Parquet statistics can prune all other
    files. Messages are shuffled only if that range also contains seen offsets.
    """
    offsets = log.select("log_offset")
    seen = seen.select("log_offset").filter(_in_offset_range(offsets))
    if seen.isEmpty():
        return log
    in_new_range = _in_offset_range(offsets.join(seen, "log_offset", "anti"))
    log = log.filter(in_new_range)
    seen = seen.filter(in_new_range)
    return log if seen.isEmpty() else log.join(seen, "log_offset", "anti")


def _in_offset_range(offsets: DataFrame) -> Column:
    min_offset, max_offset = offsets.agg(
        F.min("log_offset"), F.max("log_offset")
    ).first()
    return col("log_offset").between(min_offset, max_offset)
