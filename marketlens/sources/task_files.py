"""Distributed file operations: list, read, write and delete whole files in Spark tasks.

Spark's built-in readers index every file on the driver and skip empty files. This module represents
a file listing as a regular DataFrame instead. Tasks access storage through PyArrow.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or
from pyspark.sql.types import BinaryType

from marketlens.schema import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, build_schema
from marketlens.sources.folders import Folder, checkpoint_df

# Pickle this module by value so the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_FILES_PER_BATCH = 16


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and a path within it."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)


def list_files(folder: Folder) -> DataFrame:
    """Return the ``file_path``, ``size`` and ``landed_at`` of each file at or under ``folder``.

    Subdirectories are listed in parallel. As in Spark, names that start with a dot or an underscore
    or end in ``._COPYING_`` are treated as hidden or incomplete and skipped, along with their contents.
    """
    seed_df = folder.spark.range(1, numPartitions=1)
    entries_df = seed_df.mapInArrow(
        partial(_list_top_level_entries, folder.uri), "file_path string"
    )
    listing_schema = build_schema(file_path=STRING, size=LONG, landed_at=TIMESTAMP_NTZ)
    return _repartition_by_path(entries_df).mapInArrow(
        partial(_list_files_recursive, folder.uri), listing_schema
    )


def read_files(folder: Folder, files_df: DataFrame) -> DataFrame:
    """Add the binary ``content`` of each ``file_path``, or null if the file no longer exists."""
    output_schema = build_schema(files_df.schema, content=BinaryType())
    return _repartition_by_path(files_df).mapInArrow(
        partial(_read, folder.uri), output_schema
    )


def write_files(folder: Folder, files_df: DataFrame) -> DataFrame:
    """Lazily write each row's ``content`` to ``subfolder/name`` when the result is evaluated.

    Returns a manifest that replaces those three columns with ``file_path``, ``size`` and
    ``made_folder`` (whether the write created the directory).
    """
    passthrough_schema = files_df.drop("subfolder", "name", "content").schema
    manifest_schema = build_schema(
        passthrough_schema, file_path=STRING, size=LONG, made_folder=BOOLEAN
    )
    return files_df.mapInArrow(
        partial(_write_file_batches, folder.uri), manifest_schema
    )


def remove_files(folder: Folder, manifest_df: DataFrame) -> DataFrame:
    """Delete the files written by this run, then any directories it created that are now empty.

    Deletion is eager. Returns the distinct ``file_path`` values of the deleted files.
    """
    files_df = manifest_df.groupBy("file_path").agg(
        bool_or("made_folder").alias("made_folder")
    )
    removed_df = checkpoint_df(
        _repartition_by_path(files_df).mapInArrow(
            partial(_remove_file_batches, folder.uri), files_df.schema
        )
    )
    removed_df.where("made_folder").foreachPartition(
        partial(_remove_empty_dirs, folder.uri)
    )
    return removed_df.select("file_path")


def _repartition_by_path(files_df: DataFrame) -> DataFrame:
    # Without an explicit partition count, AQE would coalesce these small rows into a single task.
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _is_hidden(relative_path: str) -> bool:
    names = relative_path.split("/")
    return any(
        name.startswith((".", "_")) or name.endswith("._COPYING_") for name in names
    )


def _is_missing(fs: FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type == FileType.NotFound


def _list_visible_entries(fs: FileSystem, path: str, recursive: bool) -> list[FileInfo]:
    entry = fs.get_file_info(path)
    if entry.is_file:
        return [entry]
    entries = fs.get_file_info(
        FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return [entry for entry in entries if not _is_hidden(entry.path.removeprefix(path))]


def _list_top_level_entries(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        paths = [
            entry.path
            for entry in _list_visible_entries(
                *resolve_file_system(uri), recursive=False
            )
        ]
        yield pa.record_batch({"file_path": pa.array(paths, pa.string())})


def _list_files_recursive(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_file_system(uri)
    arrow_schema = pa.schema(
        {"file_path": "string", "size": "int64", "landed_at": "timestamp[us]"}
    )
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            files = (
                entry
                for entry in _list_visible_entries(fs, path, recursive=True)
                if entry.is_file
            )
            if rows := [
                (file.path, file.size, file.mtime_ns // 1000) for file in files
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)


def _read(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_file_system(uri)

    def read_content(path: str) -> bytes | None:
        with suppress(FileNotFoundError), fs.open_input_file(path) as file:
            return file.read()

    for batch in batches:
        for offset in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(offset, _FILES_PER_BATCH)
            contents = pa.array(
                map(read_content, chunk["file_path"].to_pylist()), pa.binary()
            )
            yield chunk.append_column("content", contents)


def _write_file_batches(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    (fs, root), seen_dirs = resolve_file_system(uri), set()
    for batch in batches:
        paths, sizes, new_dir_flags = [], [], []
        for subfolder, name, content in zip(
            *batch.select(["subfolder", "name", "content"])
        ):
            dir_path = f"{root}/{subfolder}"
            is_new_dir = dir_path not in seen_dirs and _is_missing(fs, dir_path)
            if is_new_dir:
                fs.create_dir(dir_path)
            seen_dirs.add(dir_path)
            # The underscore prefix hides the file from readers until the write is complete.
            temp_path = f"{dir_path}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                sizes.append(stream.write(content.as_py() or b""))
            fs.move(temp_path, f"{dir_path}/{name}")
            paths.append(f"{dir_path}/{name}")
            new_dir_flags.append(is_new_dir)
        yield (
            batch.drop_columns(["subfolder", "name", "content"])
            .append_column("file_path", pa.array(paths, pa.string()))
            .append_column("size", pa.array(sizes, pa.int64()))
            .append_column("made_folder", pa.array(new_dir_flags, pa.bool_()))
        )


def _remove_file_batches(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_file_system(uri)
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            with suppress(FileNotFoundError):
                fs.delete_file(path)
        yield batch


def _remove_empty_dirs(uri: str, removed: Iterable[tuple]) -> None:
    fs, _ = resolve_file_system(uri)
    for dir_path in {posixpath.dirname(path) for path, _ in removed}:
        with suppress(FileNotFoundError):
            if not fs.get_file_info(FileSelector(dir_path)):
                fs.delete_dir(dir_path)
