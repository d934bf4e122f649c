"""Directory helpers for the cluster's shared storage: scratch space, checkpoints and cleanup.

Intermediate results are written under ``spark.checkpoint.dir`` so that they survive executor
loss. Only a ``RunFolder`` can be deleted, and it is always a directory that the current run
created.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()
        self.uri: str = self._location.toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory exists or, if ``name`` is given, that entry in it."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Concatenating the paths in the JVM saves two Py4J calls per entry.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def touch(self, name: str) -> None:
        """Create an empty file, which is atomic on every file system."""
        self._files.create(self._location.suffix(f"/{name}"), False).close()


class RunFolder(Folder):
    """A new, uniquely named directory under ``parent``, owned by the current run."""

    _by_path: dict[str, "RunFolder"] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._by_path[self.path] = self

    @classmethod
    def made_at(cls, path: str) -> "RunFolder | None":
        """Return the directory that the current run created at ``path``, if any."""
        return cls._by_path.get(path)

    def save(
        self, name: str, df: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and read it back to truncate its lineage."""
        df.write.parquet(f"{self.path}/{name}", partitionBy=list(partition_cols))
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def take_over(self, source: "RunFolder", name: str) -> None:
        """Replace this empty directory by moving subdirectory ``name`` of ``source``, if any."""
        if source.exists(name):
            self._files.delete(self._location, False)
            if not self._files.rename(
                source._location.suffix(f"/{name}"), self._location
            ):
                raise OSError(f"cannot move {source.path}/{name} to {self.path}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._location, True)
        self._by_path.pop(self.path, None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if needed.

    ``spark.checkpoint.dir`` may only be unset in local mode, which falls back to a temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def working_folder(
    spark: SparkSession, parent: str | None = None
) -> Iterator[RunFolder]:
    """Yield a scratch directory under ``parent`` or the checkpoint directory; delete it on exit."""
    folder = RunFolder(spark, parent or get_checkpoint_dir(spark), "work")
    try:
        yield folder
    finally:
        folder.remove()
