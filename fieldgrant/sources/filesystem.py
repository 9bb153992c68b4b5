"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class FileSystem:
    """Wrapper around the Hadoop FileSystem for a location, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a folder."""
        return self._files.isDirectory(self._path(path))

    def data_files(self, path: str) -> list[FileStatus]:
        """Recursively list the files at or under a path, skipping hidden ones as Spark does."""
        files = []
        for status in self._files.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                files += self.data_files(entry_path)
            else:
                files.append(
                    FileStatus(
                        entry_path, status.getLen(), status.getModificationTime()
                    )
                )
        return files

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if the path already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fails if the path already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, source_path: str, target_path: str) -> None:
        """Rename a fully written file or folder to its final path. Fails if the target exists."""
        target = self._path(target_path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(source_path), target
        ):
            raise FileExistsError(target_path)

    def remove(self, path: str) -> None:
        """Recursively delete a folder. Use only on folders created by the current run."""
        self._files.delete(self._path(path), True)
