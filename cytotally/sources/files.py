"""File system operations and file statistics that PySpark does not expose.

This is the only module that accesses the JVM directly. It works on any file system that Spark can access.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain file scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_under_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    input_files = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toList()
    )
    paths = spark._jsc.parallelize(
        getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava(
            input_files
        )
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths.rdd(), string_encoder).toDF(), spark
    ).toDF("path")


class Folder:
    """A folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(location)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    @property
    def depth(self) -> int:
        """The number of components in the folder's path, or in the parent's path if the location is a file."""
        return self._system.makeQualified(self._path).depth() - self._system.isFile(
            self._path
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def has(self, name: str) -> bool:
        """Return whether the given path exists, relative to the folder."""
        return self._system.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of the folder in bytes, including subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within the folder. Raises ``FileExistsError`` if the target already exists."""
        source = self._path_class(self._path, name)
        target = self._path_class(self._path, new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise FileExistsError(target.toString())

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{name.rpartition('/')[0] or '.'}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path_class(self._path, temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, name)
