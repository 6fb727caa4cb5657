"""Utilities for paths and small metadata files on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

# Reader options that bypass Hadoop's local checksum files, whose names cannot contain a colon.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def resolve_task_path(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a task (shared mount, HDFS, S3, GCS or Azure)."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(?:(\w+):(//[^/]*)?)?(.*)", path
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), uri_path
    fs, root = FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:{authority or '//'}/"
    )
    return fs, root.rstrip("/") + uri_path


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def encoded_path(self) -> str:
        """Return the absolute path, percent-encoded as in Spark's ``_metadata.file_path``."""
        return self._system.makeQualified(self._path).toUri().getRawPath().rstrip("/")

    def files(self) -> list[str]:
        """Recursively list the relative paths of all files in the folder, including hidden ones."""

        def walk(folder: "Location", prefix: str) -> Iterator[str]:
            for name, is_folder in folder.entries().items():
                if is_folder:
                    yield from walk(
                        Location(self._spark, f"{folder}/{name}"), f"{prefix}{name}/"
                    )
                else:
                    yield prefix + name

        return sorted(walk(self, ""))

    def entries(self) -> dict[str, bool]:
        """Map each entry name in the folder to whether it is a subfolder.

        The listing is fetched as a single string, since one JVM call per entry would take minutes.
        """
        jvm, fs = self._spark._jvm, self._system
        if fs.getUri().getScheme() == "file":
            fs = getattr(jvm, WITHOUT_CHECKSUM_FILES["fs.file.impl"])()
            fs.initialize(self._system.getUri(), self._system.getConf())
        array_to_string = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString
        listing = array_to_string(fs.listStatus(self._path))
        _, *statuses = listing.split(f"path={self.qualified().rstrip('/')}/")
        parts = (status.rpartition("; isDirectory=") for status in statuses)
        return {name: rest.startswith("true") for name, _, rest in parts}

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename the file or folder, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
