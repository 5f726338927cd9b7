"""Basic directory operations for any file system that Spark can write to."""

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    return "/".join([str(base).rstrip("/"), *parts])


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and host resolved by Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether the directory contains anything other than marker and checksum files."""
        return any(not name.startswith(("_", ".")) for name in self.names())

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to `target`, which must not exist. Atomic on HDFS and local disk."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri()} to {target.uri()}")
