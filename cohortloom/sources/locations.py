"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class Location:
    """A minimal Hadoop FileSystem wrapper for a path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently on every node."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def signature(self) -> str:
        """Return a fingerprint of the data files' paths, sizes and modification times.

        Spark distributes the file listing for large folders.
        """
        if not self.exists():
            return "absent"
        if not self.is_folder():
            status = self._system.getFileStatus(self._path)
            return f"{status.getLen()}:{status.getModificationTime()}"
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._text)
        )
        count, digest = files.agg(
            F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count}:{digest}"

    def touch(self) -> None:
        self._system.create(self._path, True).close()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_tail(self, size: int) -> bytes:
        """Read the last ``size`` bytes of the file, or the whole file if it is shorter."""
        with closing(self._system.open(self._path)) as stream:
            stream.seek(max(self._system.getFileStatus(self._path).getLen() - size, 0))
            return bytes(stream.readAllBytes())

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing and renaming a temporary file. The target must not exist."""
        if self.exists():
            raise FileExistsError(self._text)
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._text}")

    def rename(self, target: Location) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self._text} to {target}")

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create a temporary folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._text)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
