"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def depth(self) -> int:
        """Return the number of path components from the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names of this folder's direct children, or return an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def parquet_columns(self) -> list[str]:
        """Read the top-level column names from the Parquet footer, avoiding a Spark job for schema inference."""
        reader = self._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            self._fs.getConf(), self._path
        )
        try:
            return [
                column.getName()
                for column in reader.getFileMetaData().getSchema().getFields().toArray()
            ]
        finally:
            reader.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Move the file or folder to `target`, which must be on the same file system and must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(
                f"{self._path.toString()} cannot be moved to {target._path.toString()}"
            )

    def create(self, text: str) -> None:
        """Atomically create a new file containing `text`.

        Raises:
            FileExistsError: The path already exists.
        """
        staging_path = self._path.suffix(f".{uuid4().hex}.staged")
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(staging_path, self._path):
            raise FileExistsError(self._path.toString())


class NewPath(SharedPath):
    """A new, randomly named folder under `parent`. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = prefix + uuid4().hex
        self.location = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.location)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete this folder, or only the direct child named `child`."""
        if child is None or child in self.names():
            self._fs.delete(
                self._path.suffix(f"/{child}") if child else self._path, True
            )


class ScratchPath(NewPath):
    """A new folder for intermediate tables."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "shelflife-")
