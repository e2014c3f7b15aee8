"""File system operations not provided by the DataFrame reader and writer APIs."""

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class TemporaryFolder(NamedTuple):
    """A temporary folder created by this run. The library never deletes any other folder."""

    name: str
    location: str
    remove: Callable[[], None]


class Folder:
    """A folder on any Hadoop-compatible file system. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, path: str) -> str:
        return f"{self.location}/{path}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names under `path`, excluding Spark's hidden marker files."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def find(self, path: str, pattern: str) -> list[str]:
        """Return the sorted glob matches under `path`, relative to it."""
        matches = self._fs.globStatus(self._path(f"{path}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(str(status.getPath()).split("/")[-depth:]) for status in matches
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        target_path = self._path(dst)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path):
            raise FileExistsError(self / dst)
        if not self._fs.rename(self._path(src), target_path):
            raise OSError(f"could not rename {self / src} to {self / dst}")

    def make_temporary(self, parent: str) -> "TemporaryFolder":
        """Create a randomly named subfolder that is deleted when the application exits."""
        name = f"{parent}/{uuid4().hex}"
        path = self._path(name)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

        def remove() -> None:
            self._fs.delete(path, True)
            self._fs.cancelDeleteOnExit(path)

        return TemporaryFolder(name, self / name, remove)

    def _path(self, path: str):
        return self._hadoop_path(self / path)


def get_input_size_bytes(df: DataFrame) -> int:
    """Estimate the input size of `df`. A folder with multiple input files is counted in full."""
    files_by_folder = defaultdict(list)
    for file in [] if df.isStreaming else df.inputFiles():
        folder, _, name = unquote(file).rpartition("/")
        files_by_folder[folder].append(name)
    return sum(
        Folder(df.sparkSession, folder).size(names[0] if len(names) == 1 else "")
        for folder, names in files_by_folder.items()
    )
