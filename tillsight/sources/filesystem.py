"""Path helpers for the cluster's Hadoop-compatible file system, using the Spark session's credentials."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._hadoop_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        self._publish(self._draft(content))

    def create_from_parts(self, header: bytes, parts: Sequence[HadoopPath]) -> None:
        """Like `create_bytes`, but concatenate ``header`` and part files just written to the same directory.

        The part files are deleted. HDFS concatenates them without copying data; other file systems stream a copy.
        """
        part_paths = [part._hadoop_path for part in parts if part.size()]
        if part_paths and self._fs.getUri().getScheme() == "hdfs":
            temp_path = self._draft(header)
            gateway = self._spark.sparkContext._gateway
            sources = gateway.new_array(
                gateway.jvm.org.apache.hadoop.fs.Path, len(part_paths)
            )
            for index, path in enumerate(part_paths):
                sources[index] = path
            self._fs.concat(temp_path, sources)
        else:
            temp_path = self._draft(header, part_paths)
        for part in parts:
            self._fs.delete(part._hadoop_path, False)
        self._publish(temp_path)

    def _draft(self, header: bytes, sources: Sequence[JavaObject] = ()) -> JavaObject:
        temp_path = self._hadoop_path.suffix(f".{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as output_stream:
            output_stream.write(header)
            for source in sources:
                with closing(self._fs.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)
        return temp_path

    def _publish(self, temp_path: JavaObject) -> None:
        if self._fs.exists(self._hadoop_path) or not self._fs.rename(
            temp_path, self._hadoop_path
        ):
            raise FileExistsError(self.path)


class UniqueDirectory(HadoopPath):
    """A newly created, uniquely named directory that the caller can remove."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)


class TemporaryFolder(UniqueDirectory):
    """A temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._hadoop_path)
