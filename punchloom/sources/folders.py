"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the files and subdirectories, without recursing."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def remove_at_exit(self) -> None:
        """Delete the directory when Spark shuts down. Use only on one this run just created."""
        self._files.deleteOnExit(self._path)

    def remove_early(self) -> None:
        """Delete the directory now, but only if it is marked for deletion at exit."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def move_to(self, path: str) -> None:
        """Rename the directory to ``path``, which must be on the same file system and not exist."""
        target = self._path_class(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Cannot move {self._path.toString()} to {path}")

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename files ending in ``old_suffix``, for extensions that Spark's writers cannot set."""
        for name in self.names():
            if name.endswith(old_suffix):
                target = self._path_class(
                    self._path, name.removesuffix(old_suffix) + new_suffix
                )
                if not self._files.rename(self._path_class(self._path, name), target):
                    raise FileExistsError(target.toString())

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is not overwritten."""
        temp_path = self._path_class(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._path_class(self._path, name)
        if self.holds(name) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())
