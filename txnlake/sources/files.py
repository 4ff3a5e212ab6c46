"""File operations that DataFrame writers do not provide, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class Location:
    """A file or directory, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def size_bytes(self) -> int:
        """Return the size of the file, or the total size of all files under the directory."""
        if not self.exists():
            raise FileNotFoundError(self.uri())
        return self._files.getContentSummary(self._path).getLength()

    def numbered_folders(self, *columns: str) -> list[tuple[int, ...]]:
        """Return the sorted values of nested ``column=number`` partition directories, one level per column."""
        pattern = "/".join(
            [literal_path(self.uri()), *(f"{column}=*[0-9]" for column in columns)]
        )
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._path_of(pattern)) or []
        )
        return sorted(
            tuple(int(part.split("=")[1]) for part in path.split("/")[-len(columns) :])
            for path in paths
        )

    def make_folder(self) -> None:
        """Create the directory and its parents, if they are missing."""
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri()} to {target.uri()}")

    def move_data_into(self, target: "Location") -> None:
        """Move data files into ``target``, preserving partition directories. A rerun resumes an interrupted move."""
        target.make_folder()
        for status in self._files.listStatus(self._path):
            name = status.getPath().getName()
            src, dst = (
                Location(self._spark, f"{parent.uri()}/{name}")
                for parent in (self, target)
            )
            if status.isDirectory() and "=" in name:
                src.move_data_into(dst)
            elif not name.startswith(("_", ".")):
                src.move_to(dst)

    def write_text(self, text: str) -> None:
        """Overwrite the file with ``text``."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Return the file's contents, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory name under ``parent``, and delete that directory if the block succeeds.

    On failure the directory is kept, so that the interrupted work can be recovered from it.
    """
    name = uuid.uuid4().hex
    yield name
    work_dir = Location(spark, f"{parent}/{name}")
    work_dir._files.delete(work_dir._path, True)
