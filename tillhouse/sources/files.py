"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, stripping any byte order mark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file. Omit ``text`` to create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


class ManagedFolder:
    """A newly created folder that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.path = f"{parent.rstrip('/')}/{name}"
        self._store, self._location = _resolve_hadoop_path(spark, self.path)
        if self._store.exists(self._location):
            raise FileExistsError(f"{self.path} already exists")
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    @property
    def uri(self) -> str:
        """The fully qualified URI (with scheme and authority), for readers that do not use Hadoop's defaults."""
        return self._store.makeQualified(self._location).toUri().toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
