"""Small-file operations on any file system that Spark is configured for."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return ``path`` fully qualified, so that it is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI for use by other libraries."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return True if a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def paths_like(self, pattern: str) -> list[str]:
        """Return the absolute paths that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern))
        return [match.getPath().toString() for match in matches]

    def make_folder(self, path: str) -> None:
        """Create the folder and its parents if they don't exist."""
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on JVM exit. Fails if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a folder created by ``make_temporary_folder``. Any other path is ignored."""
        if self._system.cancelDeleteOnExit(self._path(path)):
            self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. Fails if the path already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, temp_path: str, text: str) -> None:
        """Write ``text`` to ``temp_path`` and rename it to ``path``, which must not exist yet."""
        self.write_bytes(temp_path, text.encode())
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)
