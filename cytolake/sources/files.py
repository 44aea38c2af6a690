"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_URI_SCHEME_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*:/*"


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def encode_folder_name(name: str) -> str:
    """Percent-encode a name, including a leading ``.`` or ``_`` that would make Spark treat the folder as hidden."""
    encoded = quote(name, safe="") or "%"
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )


def normalize_scan_path(file_path: Column | str) -> Column:
    """Normalize a scan's ``_metadata.file_path`` to the format returned by ``HadoopFileSystem.bare``."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(file_path, _URI_SCHEME_PATTERN, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )


class HadoopFileSystem:
    """File system access using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme and authority."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def bare(self, path: str) -> str:
        """Return the absolute path without its URI scheme, which can be written in several ways."""
        return re.sub(_URI_SCHEME_PATTERN, "", self.absolute(path))

    def children(self, folder: str) -> list[str]:
        """List the names in a folder in sorted order, excluding hidden files and Spark's marker files."""
        fs, hadoop_path = self.locate(folder)
        statuses = fs.listStatus(hadoop_path)
        names = (statuses[i].getPath().getName() for i in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def total_bytes(self, path: str) -> int:
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that does not exist yet."""
        fs, target_path = self.locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise OSError(f"Cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode("utf-8")

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically, so readers never see partial content."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self.locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Atomically rename a staged file to its final path, overwriting any existing file."""
        fs, hadoop_path = self.locate(path)
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            fs.getUri(), self._conf
        )
        file_context.rename(self._path(staging_path), hadoop_path, options)


class StagingFolder:
    """A new, uniquely named folder for an in-progress write. Call ``abandon`` to delete it if the write fails."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex[:8]}"
        self._system, self._location = HadoopFileSystem(spark).locate(
            f"{parent}/{self.name}"
        )
        if self._system.exists(self._location):
            raise FileExistsError(f"{parent}/{self.name}")
        self._system.mkdirs(self._location)

    def abandon(self) -> None:
        self._system.delete(self._location, True)


class TemporaryFolder:
    """A randomly named folder that is deleted when its ``with`` block exits or the application ends."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self._system, self._location = HadoopFileSystem(spark).locate(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
