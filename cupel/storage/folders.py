"""Access control files and folder sizes on any Spark-supported file system (HDFS, S3, local, ...)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, portable across machines and libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the matching URIs. A plain path matches only itself."""
        statuses = self._files.globStatus(self._path) or []
        return [status.getPath().toUri().toASCIIString() for status in statuses]

    def has(self, name: str) -> bool:
        """Check whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def data_bytes(self) -> int:
        """Return the recursive size of the folder in bytes, excluding its ``_SUCCESS`` marker."""
        marker = self._child("_SUCCESS")
        marker_bytes = (
            self._files.getFileStatus(marker).getLen() if self.has("_SUCCESS") else 0
        )
        return self._files.getContentSummary(self._path).getLength() - marker_bytes

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.draft-{uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raises ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._child(name), target):
            raise FileExistsError(f"{target.toString()} already exists")

    def _child(self, name: str):
        return self._path_type(self._path, name)
