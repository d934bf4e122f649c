"""Landing zones: directories of cleaned quotes in JSON files, staged for loading.

Each batch has a subdirectory named ``batch_id=N`` or ``batch-N``; all other files belong to
batch 0. A file contains either one JSON array or JSON Lines, depending on its name.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    right,
    sha2,
    struct,
    to_json,
    try_validate_utf8,
    xxhash64,
)

from marketlens.functions.times import timestamp_to_number, to_utc_timestamp
from marketlens.schema import QUOTE_SCHEMA, QUOTE_COLUMNS, TIMESTAMP_NTZ
from marketlens.sources import task_files
from marketlens.sources.folders import Folder, RunFolder, checkpoint_df
from marketlens.sources.tables import FILE_STREAM_OPTIONS

# Files are read and validated whole; this limit keeps each to about 5 MB.
_RECORDS_PER_FILE = 10_000
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_PART_FILE_PATTERN = r"part-\d+-([0-9a-f-]{36})[.-]c\d+\.txt\z"
_BATCH_DIR_PATTERN = r".*/batch(?:_id=|-)(-?\d+)/"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_WATCHED_DIR_KEY = "watched_folder"


def extract_write_id() -> Column:
    """Extract the ``write_landing`` job UUID from ``file_path``; empty for external files."""
    return regexp_extract("file_path", _PART_FILE_PATTERN, 1).alias("write_id")


def is_json_lines() -> Column:
    """Return whether ``file_path`` indicates JSON Lines rather than a JSON array."""
    return col("file_path").endswith(".jsonl") | (extract_write_id() != "")


def hash_content() -> Column:
    """Hash a file's ``content`` into a ``digest`` column."""
    return xxhash64("content").alias("digest")


def write_landing(
    quotes: DataFrame, folder: str, empty_cycles: DataFrame | None = None
) -> None:
    """Write each cycle as a JSON Lines batch, overwriting any previous output for that cycle.

    The batch ID is the cycle timestamp's digits. Each of the ``empty_cycles`` is written as one
    blank line, since a cycle without records is still a batch, and loading it empties the table.
    """
    batch_id = timestamp_to_number("fetched_at").alias("batch_id")
    json_line = to_json(struct(*QUOTE_COLUMNS), _TIMESTAMP_OPTIONS).alias("line")
    lines = quotes.hint("rebalance", "fetched_at").select(batch_id, json_line)
    if empty_cycles is not None:
        lines = lines.unionByName(empty_cycles.select(batch_id, lit("").alias("line")))
    Folder(quotes.sparkSession, folder).create()
    (
        lines.write.partitionBy("batch_id")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=_RECORDS_PER_FILE)
        .mode("overwrite")
        .text(folder)
    )


def read_landed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quotes written by ``write_landing``, failing on any malformed line."""
    reader = spark.read.schema(QUOTE_SCHEMA).options(
        mode="FAILFAST", **_TIMESTAMP_OPTIONS
    )
    return reader.json(folder, recursiveFileLookup=True)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at or under ``path``, one per row, unvalidated and including empty files."""
    landing_zone = LandingZone(Folder(spark, path))
    return landing_zone.read(landing_zone.waiting())


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of ``read_landing``. Files must be fully written when they appear.

    A file deleted before it is read, because its cycle was overwritten, is skipped. A zero-byte
    file triggers a micro-batch but produces no row, so jobs must also call ``list_empty_files``.
    """
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).options(**FILE_STREAM_OPTIONS)
    files = reader.load(
        folder, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
    )
    return files.select(
        col("path").alias("file_path", metadata={_WATCHED_DIR_KEY: str(folder)}),
        _extract_batch_id("path"),
        to_utc_timestamp("modificationTime").alias("landed_at"),
        _decode_content(),
    )


def list_empty_files(stream: DataFrame) -> DataFrame | None:
    """List the zero-byte files now in a ``stream_landing`` directory; None for other streams."""
    folder = stream.schema["file_path"].metadata.get(_WATCHED_DIR_KEY)
    if folder is None:
        return None
    pending_files = LandingZone(Folder(stream.sparkSession, folder)).waiting()
    empty_files = pending_files.where(col("size") == 0)
    return empty_files.withColumn("content", lit("")).select(stream.columns)


def _extract_batch_id(path_col: str) -> Column:
    batch_id = regexp_extract(path_col, _BATCH_DIR_PATTERN, 1).try_cast("long")
    return coalesce(batch_id, lit(0)).alias("batch_id")


def _decode_content() -> Column:
    return try_validate_utf8(col("content").cast("string")).alias("content")


class LandingZone:
    """A landing zone populated by an external producer. Executors only list and read it."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self.path = folder.path

    def waiting(self) -> DataFrame:
        """List each file's ``file_path``, ``size``, ``landed_at``, ``batch_id`` and ``digest``.

        The digest is null unless it is known without reading the file. Raises
        ``FileNotFoundError`` if the landing path does not exist.
        """
        if not self._folder.exists():
            raise FileNotFoundError(f"the landing path does not exist: {self.path}")
        null_digest = lit(None).cast("long").alias("digest")
        return task_files.list_files(self._folder).select(
            "*", _extract_batch_id("file_path"), null_digest
        )

    def read(self, listing: DataFrame, *extra_cols: str) -> DataFrame:
        """Read the listed files. ``content`` is null for missing files and invalid UTF-8."""
        files = listing.select("file_path", "batch_id", "landed_at", *extra_cols)
        return task_files.read_files(self._folder, files).withColumn(
            "content", _decode_content()
        )


class ManagedLandingZone(LandingZone):
    """A landing zone owned by a job and persisted across runs.

    A job that deletes files after loading them first copies them here, and only files received by
    the current run can be deleted. Source files are never modified. Redelivered files get the same
    names, so ``landed_at`` is left null and changes are detected by digest.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._manifests: list[DataFrame] = []

    def receive(self, source_files: DataFrame) -> DataFrame:
        """Write each row as a file on the executors, sanitizing names to prevent path traversal.

        Returns a manifest like that of ``waiting``, with each source path in ``delivered_as``.
        """
        sanitized_suffix = regexp_replace(
            right("file_path", lit(100)), "[^A-Za-z0-9.-]", "~"
        )
        files = source_files.select(
            col("file_path").alias("delivered_as"),
            "batch_id",
            hash_content(),
            lit(len(self._manifests)).alias("arrival"),
            concat(lit("batch_id="), "batch_id").alias("subfolder"),
            concat_ws("-", sha2("file_path", 224), sanitized_suffix).alias("name"),
            col("content").cast("binary"),
        )
        self._folder.create()
        self._manifests.append(
            checkpoint_df(task_files.write_files(self._folder, files))
        )
        return _clear_landed_at(self._manifests[-1])

    def waiting(self) -> DataFrame:
        self._folder.create()
        listing = _clear_landed_at(super().waiting())
        if not self._manifests:
            return listing
        received_by_path = reduce(DataFrame.union, self._manifests).groupBy("file_path")
        latest_digests = received_by_path.agg(
            max_by("digest", "arrival").alias("digest")
        )
        return listing.drop("digest").join(latest_digests, "file_path", "left")

    def retire(self, loaded_files: DataFrame) -> DataFrame:
        """Delete the ``loaded_files`` that the current run received, on the executors.

        Returns the ``file_path`` of each deleted file, including any that were already missing.
        """
        loaded_paths = loaded_files.select("file_path")
        if not self._manifests:
            return loaded_paths.limit(0)
        owned_files = reduce(DataFrame.union, self._manifests).join(
            loaded_paths, "file_path", "left_semi"
        )
        return task_files.remove_files(self._folder, owned_files)


def _clear_landed_at(files: DataFrame) -> DataFrame:
    return files.withColumn("landed_at", lit(None).cast(TIMESTAMP_NTZ))


class RunLandingZone(LandingZone):
    """A landing zone created for a single run, which therefore owns every file in it."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(RunFolder(spark, parent, "run"))

    def retire_all_but(self, rejected_batches: DataFrame) -> None:
        """Delete all batches except ``rejected_batches``, and the directory if there are none."""
        if rejected_batches.isEmpty():
            self._folder.remove()
        else:
            loaded_files = self.waiting().join(
                rejected_batches, "batch_id", "left_anti"
            )
            task_files.remove_files(
                self._folder, loaded_files.withColumn("made_folder", lit(False))
            )
