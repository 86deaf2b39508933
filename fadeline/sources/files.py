"""File utilities for any Hadoop-compatible file system."""

import uuid
from codecs import BOM_UTF8
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the path in the URI format Spark uses for ``_metadata.file_path``."""
        canonical_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self._path.toString()
        )
        return canonical_path.toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def any_data_file(self) -> "Location | None":
        """Return a non-empty, non-hidden file at or under this path, or None if there is none."""
        if not self.exists():
            return None
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            if entry.getPath().getName().startswith(("_", ".")):
                continue
            child = Location(self.spark, entry.getPath().toString())
            if entry.isFile() and entry.getLen() > 0:
                return child
            if entry.isDirectory() and (data_file := child.any_data_file()):
                return data_file
        return None

    def read_bytes(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of this file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def first_line(self, max_bytes: int) -> str | None:
        """Return the first non-empty line within the first ``max_bytes`` decompressed bytes.

        Returns an empty string if there is no such line, or None if the file is empty.
        """
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._files.getConf()).getCodec(self._path)
        with closing(self._files.open(self._path)) as raw_stream:
            with closing(
                codec.createInputStream(raw_stream) if codec else raw_stream
            ) as stream:
                head = bytes(stream.readNBytes(max_bytes))
        line = next(filter(None, head.removeprefix(BOM_UTF8).splitlines()), b"")
        return line.decode(errors="replace") if head else None

    def read_text(self) -> str:
        return self.read_bytes(self._files.getFileStatus(self._path).getLen()).decode()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Raise if it already exists."""
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(f"another job has written {self.path}")

    def fingerprint(self) -> str:
        """Hash the files' paths, sizes and modification times without reading their contents."""
        listing = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return listing.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]
