"""File operations missing from the DataFrame API, for any Hadoop-compatible file system.

None of these operations delete or overwrite data.
"""

import json
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory, addressed by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern, or return an empty list if this is not a directory."""
        if not self.is_folder():
            return []
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return [status.getPath().getName() for status in statuses]

    def first_data_file(self) -> str | None:
        """Return the path of this file, or of the first file under this directory that Spark does not treat as hidden."""
        root = self._system.makeQualified(self._path).toString()
        file_iterator = self._system.listFiles(self._path, True)
        while file_iterator.hasNext():
            path = file_iterator.next().getPath().toString()
            if not any(
                name.startswith(("_", "."))
                for name in path.removeprefix(root).split("/")
            ):
                return path
        return None

    def total_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist. Atomic where the file system supports it."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def create(self, content: bytes = b"") -> None:
        """Create a small file, along with any missing parent directories."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(content))

    def write_json(self, document: dict) -> None:
        """Write a small JSON document to a new file."""
        self.create(f"{json.dumps(document, indent=2)}\n".encode())

    def read_json(self) -> dict:
        """Read a small JSON document."""
        if not self.exists():
            raise FileNotFoundError(f"No file at {self.uri}")
        with closing(self._system.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())
