"""Helpers for small control files and directory listings on any file system that Spark supports."""

import contextlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._filesystem = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, resolving relative paths and the default file system."""
        return self._filesystem.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named file, or by default the folder itself, exists."""
        return self._filesystem.exists(self._at(name))

    def children(self, subfolder: str = "") -> list[str]:
        """The sorted names directly inside a subfolder or the folder itself; none if it does not exist."""
        statuses = (
            self._filesystem.listStatus(self._at(subfolder))
            if self.exists(subfolder)
            else ()
        )
        if not statuses:
            return []
        # Fetch all paths as one string: a JVM call per entry would slow a streaming query down as its table grows.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        parent = paths[0].getParent().toString()
        return sorted(f",{listing}".split(f",{parent}/")[1:])

    @contextlib.contextmanager
    def temporary(self, keep_on_failure: bool = False) -> Iterator["Folder"]:
        """Create the folder and delete it on exit. If it already exists, raise ``FileExistsError`` and leave it intact."""
        if self.exists():
            raise FileExistsError(f"A temporary folder must be new: {self.path}")
        self._filesystem.mkdirs(self._at(""))
        skip_cleanup = keep_on_failure
        try:
            yield self
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._filesystem.delete(self._at(""), True)

    def write_text(self, name: str, text: str = "") -> None:
        """Write ``text`` to a new file. Existing files are never overwritten."""
        stream = self._filesystem.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the full contents of a control file."""
        stream = self._filesystem.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Input folder does not exist: {path}")


def resolve_arrow_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and the path within it, for opening files inside a task."""
    scheme, authority = urlsplit(path)[:2]
    fs_path = path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), fs_path
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + fs_path
