"""Directory and marker file operations on any file system that Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size of the file or directory in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str = "") -> None:
        """Atomically create a file in this directory, so readers never see a partial write."""
        temp_path = self / f"_{uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._system.rename(temp_path._path, target._path):
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )

    def temporary_folder(self, prefix: str) -> "StoragePath":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(temp_dir._path)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir
