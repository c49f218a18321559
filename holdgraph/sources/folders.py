"""Path operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with the file operations that restartable jobs need.

    Publishing relies on an atomic directory rename, as Structured Streaming checkpoints do, and
    assumes a single writer per output at a time.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether this path is on the local file system rather than a remote store."""
        return self.file_system.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, failing if it already exists."""
        with closing(self.file_system.create(self.hadoop_path, False)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as file:
            return file.readAllBytes().decode()

    def names(self) -> list[str]:
        """Return the sorted child names, excluding hidden entries that Spark ignores."""
        if not self.exists():
            return []
        children = self.file_system.listStatus(self.hadoop_path)
        names = (child.getPath().getName() for child in children)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot publish {self.path} as {target.path}")

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a hidden staging directory and atomically rename it to this path on success.

        An interrupted run leaves only the staging directory, which readers ignore.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} exists already; choose a new folder")
        parent, separator, _ = self.path.rpartition("/")
        staging_dir = Folder(
            self.spark, f"{parent}{separator}_draft-{uuid.uuid4().hex}"
        )
        yield staging_dir
        staging_dir.move_to(self)
