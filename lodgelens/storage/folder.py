"""A folder on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop path wrapper for operations such as listing entries and writing marker files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.resolve()
        return file_system.isFile(path)

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry under the folder matches the glob pattern."""
        file_system, path = (self / pattern).resolve()
        return bool(file_system.globStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file. A failed job cannot leave it partially written."""
        file_system, path = (self / name).resolve()
        file_system.create(path).close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        file_system, path = self.resolve()
        _, target_path = target.resolve()
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")
