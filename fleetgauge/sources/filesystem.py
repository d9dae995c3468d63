"""Directory listing and atomic commits on Hadoop-compatible file systems."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class AtomicFolder:
    """A directory whose subdirectories are committed atomically.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames, such as HDFS.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, subdir: str = "") -> list[str]:
        """List entry names in the directory or ``subdir``. Return an empty list if it does not exist."""
        root = self._hadoop_path(f"{self.path}/{subdir}")
        if not self._files.exists(root):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(root)]

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(f"{self.path}/{name}")
        ).getLength()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising ``OSError`` if the target exists or the rename fails."""
        source, target = (
            self._hadoop_path(f"{self.path}/{name}") for name in (old_name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(
                f"could not publish {self.path}/{new_name}; is another job writing there?"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path to write to, and rename it to ``name`` if the block succeeds.

        A failed attempt leaves a ``_pending-`` directory behind, which Spark and Hive readers ignore.
        """
        temp_name = f"_pending-{uuid.uuid4().hex}"
        yield f"{self.path}/{temp_name}"
        self.rename(temp_name, name)
