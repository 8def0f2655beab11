"""Versioned Parquet outputs that are safe against failed and retried writes.

Every write has a version number, such as a micro-batch ID, and is idempotent: rewriting a version
changes nothing. Each output supports one writer at a time.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from weirline.folders import Folder
from weirline.frames import CONCURRENT_WRITER_CONF, union_by_name
from weirline.session import defaults

# Retention window for superseded versions, which in-flight readers and retried batches may need.
RETAINED_VERSIONS = 16

BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 4096


class Feed:
    """A plain Parquet dataset with one ``version=N`` partition per write."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.name = folder.path.rpartition("/")[2]
        self.schema = schema
        self._written: set[int] = set()

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.names

    def append(self, df: DataFrame, version: int) -> None:
        """Write a version. If it already exists, the existing data is kept.

        The DataFrame is evaluated in either case, because a stateful stream commits its state only
        when its batch is consumed.
        """
        with self.folder.staging() as staging_dir:
            df.to(self.fields).write.parquet(staging_dir.path)
            self.adopt(staging_dir, version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write a version that supersedes earlier ones, and expire the one now past retention."""
        self.append(df, version)
        self.expire([version - RETAINED_VERSIONS])

    def adopt(self, staging_dir: Folder, version: int) -> None:
        """Commit a fully written directory as a version, unless that version already exists."""
        target_dir = self.folder / f"version={version}"
        if not target_dir.exists():
            staging_dir.move_to(target_dir)
            self._written.add(version)

    def expire(self, versions: Iterable[int]) -> None:
        """Delete the given versions, skipping any that this instance did not write."""
        for version in self._written.intersection(versions):
            (self.folder / f"version={version}").remove()
            self._written.remove(version)

    def versions(self) -> list[int]:
        return self.folder.numbers("version")

    def size(self, versions: Sequence[int]) -> int:
        """Return the total size of the given versions in bytes."""
        return sum((self.folder / f"version={version}").size() for version in versions)

    def read(self) -> DataFrame:
        """Read all versions."""
        return self._read([self.folder.path] if self.folder.exists() else []).drop(
            "version"
        )

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        return self._read(
            [f"{self.folder.path}/version={version}" for version in versions]
        )

    def read_version(self, version: int) -> DataFrame:
        return self.read_versions([version]).drop("version")

    def read_latest(self) -> DataFrame:
        """Read only the latest version, for outputs where each version is a full snapshot."""
        return self.read_versions(self.versions()[-1:]).drop("version")

    def read_previous(self, version: int) -> DataFrame:
        """Read the previous batch's output, or an empty DataFrame for version 0."""
        return self.read_versions([version - 1] if version else []).drop("version")

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.schema}, version bigint")
        return (
            reader.option("basePath", self.folder.path) if paths else reader
        ).parquet(*paths)


def save(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` as the folder's next version, superseding earlier ones, and read it back."""
    feed = Feed(folder, get_schema_ddl(df))
    version = max(feed.versions(), default=-1) + 1
    feed.append(df, version)
    return feed.read_version(version)


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def route_to_feeds(df: DataFrame, routes: dict[Feed, Column], version: int) -> None:
    """Append each row to the first feed whose condition it matches, in a single pass."""
    columns = dict.fromkeys(name for feed in routes for name in feed.columns)
    route_index = coalesce(
        *(when(condition, index) for index, condition in enumerate(routes.values()))
    )
    routed_df = df.select(*columns, route_index.alias("route")).filter(
        col("route").isNotNull()
    )
    with next(iter(routes)).folder.staging() as staging_dir:
        with defaults(df.sparkSession, CONCURRENT_WRITER_CONF):
            routed_df.write.partitionBy("route").parquet(staging_dir.path)
        for index, feed in enumerate(routes):
            partition_dir = staging_dir / f"route={index}"
            partition_dir.create()
            feed.adopt(partition_dir, version)


class _BucketedFeed(Feed):
    """A feed whose versions are hash-bucketed by key, so that lookups can prune files."""

    def __init__(self, folder: Folder, schema: str, key: str):
        super().__init__(folder, schema)
        self._key = key

    def append_buckets(self, df: DataFrame, version: int, size_bytes: int) -> None:
        num_buckets = min(size_bytes // BUCKET_BYTES + 1, MAX_BUCKETS)
        partition_cols = {
            "buckets": lit(num_buckets),
            "bucket": self._bucket(num_buckets),
        }
        df = df.to(self.fields).withColumns(partition_cols).hint("rebalance", "bucket")
        with self.folder.staging() as staging_dir:
            df.write.partitionBy(*partition_cols).parquet(staging_dir.path)
            self.adopt(staging_dir, version)

    def read_buckets(self, version: int, keys: DataFrame | None) -> DataFrame:
        """Read a version with its ``version`` column, pruned to the buckets of ``keys`` if given."""
        version_dir, paths = self.folder / f"version={version}", []
        for num_buckets in version_dir.numbers("buckets"):
            buckets_dir = version_dir / f"buckets={num_buckets}"
            paths = [buckets_dir]
            if keys is not None and num_buckets > 1:
                bucket_rows = (
                    keys.select(self._bucket(num_buckets)).distinct().collect()
                )
                paths = filter(
                    Folder.exists,
                    (buckets_dir / f"bucket={row[0]}" for row in bucket_rows),
                )
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(path.path for path in paths)).withColumn(
            "version", lit(version)
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self._key), num_buckets)


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, and reads apply those changes to the latest snapshot.
    Every ``compact_every`` upserts, the changes are compacted into one directory, or into a new
    snapshot once they reach a quarter of the current one's size. Write cost therefore scales with
    the changes, and reads scan a bounded number of directories regardless of the table's age.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        compact_every: int = RETAINED_VERSIONS,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self._snapshots = _BucketedFeed(folder / "snapshots", schema, keys[0])
        self._merged = _BucketedFeed(
            folder / "merged", f"{schema}, deleted boolean", keys[0]
        )
        self._changes = Feed(folder / "changes", self._merged.schema)

    @property
    def columns(self) -> list[str]:
        return self._snapshots.columns

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert at most one row per key. Rows with ``deleted`` set to true act as tombstones."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        self._changes.append(df, version)
        if (version + 1) % self.compact_every == 0:
            self._compact(version)
            for feed, versions in self._superseded().items():
                feed.expire(versions)

    def next_version(self) -> int:
        return max(self._changes.versions(), default=-1) + 1

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of a retained version, by default the latest.

        ``matching`` must contain the first key column and may contain others. It filters the result
        to its values and prunes the scan to their buckets.
        """
        if version is not None and version < self._oldest_version():
            raise ValueError(
                f"version {version} of {self._changes.folder.path} may have expired"
            )
        df = self._overlay(*self._live_versions(version), matching)
        return df.filter(~col("deleted")).select(self.columns)

    def superseded(self) -> list[str]:
        """List obsolete version directories from earlier runs, for a retention job to delete."""
        feed_versions = self._superseded().items()
        return [
            (feed.folder / f"version={v}").path
            for feed, versions in feed_versions
            for v in versions
        ]

    def _overlay(
        self,
        snapshot_ids: list[int],
        merged_ids: list[int],
        change_ids: list[int],
        matching: DataFrame | None,
    ) -> DataFrame:
        """Return the latest row per key across the given versions, including tombstones."""
        df = union_by_name(
            self._changes.read_versions(change_ids),
            *(self._merged.read_buckets(v, matching) for v in merged_ids),
            *(self._snapshots.read_buckets(v, matching) for v in snapshot_ids),
        ).withColumn("deleted", coalesce("deleted", lit(False)))
        num_versions = len(snapshot_ids + merged_ids + change_ids)
        if not num_versions:
            return df.limit(0)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if num_versions == 1:
            return df
        value_cols = [name for name in self.columns if name not in self.keys]
        latest_row = max_by(struct(*value_cols, "deleted"), "version").alias("row")
        return df.groupBy(self.keys).agg(latest_row).select(*self.keys, "row.*")

    def _compact(self, version: int) -> None:
        snapshot_ids, merged_ids, change_ids = self._live_versions(version)
        if not change_ids:
            return
        snapshot_bytes = self._snapshots.size(snapshot_ids)
        change_bytes = self._merged.size(merged_ids) + self._changes.size(change_ids)
        if 4 * change_bytes >= snapshot_bytes:
            self._snapshots.append_buckets(
                self.read(version), version, snapshot_bytes + change_bytes
            )
        else:
            self._merged.append_buckets(
                self._overlay([], merged_ids, change_ids, None), version, change_bytes
            )

    def _oldest_version(self) -> int:
        """Return the oldest readable version: the second-to-last compaction, or -1 if none."""
        return sorted([-1, -1, *self._snapshots.versions(), *self._merged.versions()])[
            -2
        ]

    def _superseded(self) -> dict[Feed, list[int]]:
        oldest_version = self._oldest_version()
        feeds = (self._snapshots, self._merged, self._changes)
        return {
            feed: [
                v
                for v in feed.versions()
                if v <= oldest_version and v not in live_versions
            ]
            for feed, live_versions in zip(feeds, self._live_versions(oldest_version))
        }

    def _live_versions(
        self, version: int | None
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the last snapshot, the last merge after it and later changes, as of ``version``."""

        def list_versions_after(feed: Feed, base_versions: list[int]) -> list[int]:
            newer_versions = (
                v for v in feed.versions() if v > max(base_versions, default=-1)
            )
            return [v for v in newer_versions if version is None or v <= version]

        snapshot_ids = list_versions_after(self._snapshots, [])[-1:]
        merged_ids = list_versions_after(self._merged, snapshot_ids)[-1:]
        return (
            snapshot_ids,
            merged_ids,
            list_versions_after(self._changes, snapshot_ids + merged_ids),
        )
