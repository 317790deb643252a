"""Path operations on the session's file system: HDFS, an object store or local disk."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory accessed through the Hadoop FileSystem API. For listings and small marker files only."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._text.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def modified_at(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def resolved(self) -> str:
        """Return the fully qualified URI, resolving defaults and mount points. The path must exist."""
        return self._system.resolvePath(self._path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, non-hidden paths matching ``pattern``, relative to this directory."""
        statuses = self._system.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Fetch the listing as a single "{path,path}" string to avoid several Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        folder = self._system.makeQualified(self._path).toString().rstrip("/")
        unmatched, *matches = f",{listing[1:-1]}".split(f",{folder}/")
        if unmatched:
            raise OSError(f"the listing of {folder} holds paths outside it")
        return sorted(
            match
            for match in matches
            if not match.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
        )

    def any_data_file(self) -> str | None:
        """Return this file or the first non-hidden file under this directory, if any, without a full listing."""
        if not self.is_folder():
            return self._text if self.exists() else None
        for status in self._system.listStatus(self._path):
            name = status.getPath().getName()
            if not name.startswith(_HIDDEN_PREFIXES) and (
                data_file := (self / name).any_data_file()
            ):
                return data_file
        return None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write to a hidden temporary file and rename it to this path, so readers never see a partial write."""
        temp_file = (
            Location(self._spark, self._path.getParent().toString())
            / f"_{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Move to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Only for scratch paths that this application created."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete when the JVM exits. Only for scratch paths that this application created."""
        self._system.deleteOnExit(self._path)

    def _java(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)
