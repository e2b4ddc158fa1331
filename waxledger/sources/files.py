"""File utilities for any file system that Spark can access (local, HDFS, object stores)."""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in tasks.

    Hadoop uses its own S3 schemes and leaves non-ASCII characters unescaped. PyArrow accepts neither.
    """
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=string.punctuation)
    )


class HadoopFileClient:
    """Manages folders and small text files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, in the format used by `DataFrame.inputFiles`."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def entries(self, folder: str) -> list[tuple[str, bool]]:
        """List the direct children of `folder` as sorted `(name, is_file)` pairs."""
        fs, hadoop_path = self._locate(folder)
        return sorted(
            (status.getPath().getName(), status.isFile())
            for status in fs.listStatus(hadoop_path)
        )

    def folders_holding(self, parent: str, file_name: str) -> list[str]:
        """Return the sorted names of the direct subfolders of `parent` that contain `file_name`."""
        fs, pattern = self._locate(join_path(escape_glob(parent), "*", file_name))
        return sorted(
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or []
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str) -> str:
        """Create a new, uniquely named folder inside `parent` that is removed when the JVM exits."""
        path = join_path(parent, f"waxledger-work-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new, uniquely named folder inside `parent` that is removed when the context exits."""
        path = self.make_temporary_folder(parent)
        try:
            yield path
        finally:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write `text` to a temporary file and rename it to `path`, so readers never see a partial write."""
        fs, temp_path = self._locate(f"{path}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path.toString(), path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(str(target))):
            raise OSError(f"Could not move {source} to {target}")

    def qualified(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def parent(self, path: str) -> str:
        return self._path(self.qualified(path)).getParent().toString()
