"""File utilities for any Spark-compatible storage, built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, sorted by name."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, path: str, target: str) -> None:
        if not self._system.rename(self._path(path), self._path(target)):
            raise OSError(f"could not move {path} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)


def require_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileNotFoundError`` if nothing matches ``path``."""
    if not path or not Storage(spark, path).glob(path):
        raise FileNotFoundError(f"input path does not exist: {path!r}")
