"""Read and write small text files on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory of small, write-once files."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """List the names of all non-hidden files and subdirectories."""
        if not self._files.exists(self._path):
            return []
        names = [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]
        return [name for name in names if not name.startswith(".")]

    def read(self, name: str) -> str:
        """Return the contents of a file as text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"another writer has created {self._path.toString()}/{name}"
            )
