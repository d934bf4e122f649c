"""Versioned and partitioned Parquet tables that preserve existing data when a write fails.

A plain overwrite deletes its target before writing. Instead, fully refreshed tables write each
version to a new directory, and incrementally updated tables use dynamic partition overwrite.
Both assume a single writer.
"""

import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    input_file_name,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructType

from marketlens.schema import BOOLEAN, build_schema
from marketlens.sources.folders import Folder, RunFolder

_VERSION_DIR_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]+")
_PUBLISHED_MARKER = "_PUBLISHED"
_MERGED_MARKER = "_MERGED"
PLACEHOLDER_COLUMN = "is_placeholder"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def _validate_retention(keep: int) -> int:
    if keep < 1:
        raise ValueError("at least 1 version has to be kept")
    return keep


class VersionedTable:
    """A table served from its latest published version directory.

    A version is published atomically by creating an empty marker file. The latest ``keep``
    versions written by this instance are retained for in-flight readers; None retains them all
    until ``expire`` is called. Versions written by other runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        order: Sequence[str] = (),
        keep: int | None = 3,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._order = order
        self._keep = None if keep is None else _validate_retention(keep)
        self._written: list[RunFolder] = []

    def versions(self) -> Iterator[str]:
        """Yield the paths of the published versions, newest first."""
        root = Folder(self.spark, self.path)
        for name in reversed(root.names()):
            if _VERSION_DIR_PATTERN.fullmatch(name) and root.exists(
                f"{name}/{_PUBLISHED_MARKER}"
            ):
                yield f"{root.path}/{name}"

    def current(self) -> str | None:
        """Return the path of the latest published version, if any."""
        return next(self.versions(), None)

    def read(self, subdir: str = "") -> DataFrame:
        """Read the current version, or one ``subdir`` of it if it holds several datasets.

        The DataFrame stays pinned to this version even if a newer one is published.
        """
        current_path = self.current()
        return self._read([f"{current_path}/{subdir}"] if current_path else [])

    def read_all(self) -> DataFrame:
        """Read the union of all published versions."""
        return self._read(list(self.versions()))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.load(list(paths), "parquet", self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return create_empty_df(self.spark, self.schema)

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, Folder(self.spark, self.path).names()
        )
        return max((int(match[1]) + 1 for match in matches if match), default=0)

    @contextmanager
    def new_versions(self, count: int) -> Iterator[list[RunFolder]]:
        """Yield new version directories, oldest first, and publish them if the block succeeds.

        The newest is published first, so readers never see an intermediate version as current.
        """
        first_number, versions = self.next_number(), []
        try:
            for number in range(first_number, first_number + count):
                versions.append(RunFolder(self.spark, self.path, f"v{number:010d}"))
            yield versions
        except BaseException:
            for version in versions:
                version.remove()
            raise
        self._publish(versions)
        while self._keep and len(self._written) > self._keep:
            self._written.pop(0).remove()

    @contextmanager
    def new_version(self) -> Iterator[RunFolder]:
        """Yield a single new version directory. See ``new_versions``."""
        with self.new_versions(1) as (version,):
            yield version

    def _publish(self, versions: list[RunFolder]) -> None:
        for version in reversed(versions):
            version.touch(_PUBLISHED_MARKER)
        self._written += versions

    def expire(self, keep: int) -> list[str]:
        """Delete the current run's versions that are older than the latest ``keep`` versions.

        Returns the paths of expired versions from other runs, which are unused but not deleted.
        Safe to retry: an interruption never affects the retained versions.
        """
        root = Folder(self.spark, self.path)
        skipped_paths = []
        oldest_retained = min(
            itertools.islice(self.versions(), _validate_retention(keep)), default=""
        )
        for name in filter(_VERSION_DIR_PATTERN.fullmatch, root.names()):
            path = f"{root.path}/{name}"
            if path >= oldest_retained:
                break
            if owned_version := RunFolder.made_at(path):
                owned_version.remove()
            else:
                skipped_paths.append(path)
        return skipped_paths

    def stored_versions(self) -> DataFrame:
        """Return each published ``version`` still in storage and its actual count of ``rows``."""

        def extract_version(path: Column) -> Column:
            version_str = regexp_extract(path, f".*/{_VERSION_DIR_PATTERN.pattern}", 1)
            return version_str.cast("long").alias("version")

        paths = list(self.versions())
        paths_df = self.spark.range(1).select(explode(lit(paths).cast("array<string>")))
        row_counts = (
            self._read(paths)
            .select(extract_version(input_file_name()))
            .groupBy("version")
            .count()
        )
        return (
            paths_df.select(extract_version(col("col")))
            .join(row_counts, "version", "left")
            .select("version", coalesce("count", lit(0)).alias("rows"))
        )

    @contextmanager
    def publishing(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` as a new version and publish it only if the ``with`` block succeeds."""
        if self.schema is not None:
            df = df.select(*self.schema.names)
        if self._order:
            df = df.sortWithinPartitions(*self._order)
        with self.new_version() as version:
            df.write.mode("append").parquet(version.path)
            yield self.spark.read.schema(df.schema).parquet(version.path)

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the current version and return it as read back from storage."""
        with self.publishing(df) as written_df:
            return written_df


class AppendOnlyTable(VersionedTable):
    """An append-only table in which each version is one segment. ``read_all`` returns all rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path, schema, keep=None)

    def versions(self) -> Iterator[str]:
        """Yield segment paths, newest first, up to and including the latest compacted segment."""
        for segment in super().versions():
            yield segment
            if Folder(self.spark, segment).exists(_MERGED_MARKER):
                return

    def merge(self) -> list[str]:
        """Compact all segments into one that atomically supersedes them, then ``expire`` them."""
        segments = list(self.versions())
        if len(segments) > 1:
            with self.new_version() as merged:
                self._read(segments).hint("rebalance").write.mode("append").parquet(
                    merged.path
                )
                merged.touch(_MERGED_MARKER)
        return self.expire(keep=1)


class Database:
    """A Spark catalog database that exposes tables by name to SQL users and BI tools."""

    def __init__(self, spark: SparkSession, name: str, home: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a name for a database: {name!r}")
        self.spark = spark
        self.name = name
        self._home = home

    def point(self, table_name: str, schema: StructType, location: str) -> None:
        """Point a table at the Parquet files now in ``location``.

        Creates the database and the table if they don't exist.
        """
        paths = {"home": self._home, "folder": location}
        sql_args = {key: Folder(self.spark, path).path for key, path in paths.items()}
        qualified_name = f"{self.name}.{table_name}"
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :folder", sql_args
            )
            return
        for statement in (
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :home",
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet LOCATION :folder",
        ):
            self.spark.sql(statement, sql_args)


class CatalogTable(VersionedTable):
    """A versioned table whose current version is registered in the catalog as ``name``."""

    def __init__(
        self,
        database: Database,
        table_name: str,
        path: str,
        schema: StructType,
        **options,
    ):
        super().__init__(database.spark, path, schema, **options)
        self.name = f"{database.name}.{table_name}"
        self._point_at = partial(database.point, table_name, schema)

    def ensure(self) -> None:
        """Register the current version in the catalog, publishing an empty one if none exists."""
        current_path = self.current()
        if current_path:
            self._point_at(current_path)
        else:
            self.publish(create_empty_df(self.spark, self.schema))

    def _publish(self, versions: list[RunFolder]) -> None:
        super()._publish(versions)
        self._point_at(versions[-1].path)


class PartitionedTable:
    """A table partitioned by ``partition_col`` and written a few partitions at a time.

    Partition values are passed as strings, as they appear in the directory names. If ``order`` is
    set, rows are rebalanced and sorted before writing to produce well-sized files: adaptive query
    execution splits skewed partitions across tasks and coalesces small ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = partition_col
        self._order = order

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values_df = df.select(self._partition).distinct()
        return {
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        root = Folder(self.spark, self.path)
        dir_names = [""] if partitions is None else map(self._folder_name, partitions)
        paths = [f"{self.path}/{name}" for name in dir_names if root.exists(name)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        storage_schema = build_schema(self.schema, **{PLACEHOLDER_COLUMN: BOOLEAN})
        df = (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.where(col(PLACEHOLDER_COLUMN).isNull()).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it doesn't exist."""
        self._writer(df.select(*self.schema.names)).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame, covering: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``df``, committing once all of them are written.

        Partitions in ``covering`` are also overwritten, even if ``df`` has no rows for them.
        Spark can't write an empty partition, so each gets a placeholder row that ``read`` excludes.
        """
        df = df.select(*self.schema.names)
        if covering is not None:
            placeholders = covering.select(
                self._partition, lit(True).alias(PLACEHOLDER_COLUMN)
            )
            df = df.unionByName(placeholders.distinct(), allowMissingColumns=True)
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _folder_name(self, value: str) -> str:
        return f"{self._partition}={quote(value, safe=' +')}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._order:
            sort_cols = dict.fromkeys([self._partition, *self._order])
            df = df.hint("rebalance", self._partition).sortWithinPartitions(*sort_cols)
        return df.write.partitionBy(self._partition)
