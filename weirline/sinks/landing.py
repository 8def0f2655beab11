"""Typed landing table partitioned by measurement date, with a quarantine for rejected records."""

import uuid

from pyspark.sql import DataFrame

from weirline import schemas
from weirline.folders import Folder
from weirline.frames import union_by_name
from weirline.operators.offsets import unseen

LANDING_SCHEMA = (
    "log_offset bigint, code string, type_measuring string, measured_at timestamp, value double, "
    "measured_on date"
)

# Spark's name for the partition of rows whose partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LandingTable:
    """Stores each ``log_offset`` at most once. Loads may overlap, repeat or arrive out of order."""

    def __init__(self, folder: Folder):
        self._landed = folder / "measurements"
        self._quarantine = folder / "quarantine"

    def read(self) -> DataFrame:
        return self._read(self._landed, LANDING_SCHEMA)

    def read_quarantine(self) -> DataFrame:
        return self._read(self._quarantine, schemas.QUARANTINE_SCHEMA)

    def unseen(self, log_df: DataFrame) -> DataFrame:
        """Return the records that have not been loaded or quarantined yet."""
        if not self._landed.exists():
            return log_df
        return unseen(log_df, union_by_name(self.read(), self.read_quarantine()))

    def add(self, df: DataFrame) -> None:
        """Append rows to their date partitions. Rows with a null date are quarantined."""
        load_partition = f"load={uuid.uuid4().hex}"
        with self._landed.staging() as staging_dir:
            # Rebalancing writes one file for a small partition and splits a large one across tasks.
            df.hint("rebalance", "measured_on").write.partitionBy(
                "measured_on"
            ).parquet(staging_dir.path)
            for day in staging_dir.values("measured_on"):
                date_partition = f"measured_on={day}"
                target_dir = (
                    self._quarantine
                    if day == _NULL_PARTITION
                    else self._landed / date_partition
                )
                (staging_dir / date_partition).move_to(target_dir / load_partition)

    @staticmethod
    def _read(folder: Folder, schema: str) -> DataFrame:
        paths = [folder.path] if folder.exists() else []
        return (
            folder.spark.read.schema(f"{schema}, load string")
            .parquet(*paths)
            .drop("load")
        )
