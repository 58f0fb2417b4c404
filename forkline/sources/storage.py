"""Folder operations on any file system accessible through the session's Hadoop configuration.

Deletion is deliberately restricted. `Folder.discard` deletes a folder only if this process created
it with `Folder.create`, so a mistyped root or a tampered catalog entry can never cause the loss of
data that existed before the job started.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_created_by_this_process: set[str] = set()


class Folder:
    """A fully qualified folder path, which may not exist yet."""

    def __init__(self, jvm, file_system, path):
        self._jvm = jvm
        self._file_system = file_system
        self._path = path
        self.uri: str = path.toString()

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Resolve a path or URI the way Spark's readers and writers do."""
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return cls(spark._jvm, file_system, file_system.makeQualified(path))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._jvm, self._file_system, self._child(name))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Folder) and other.uri == self.uri

    def __hash__(self) -> int:
        return hash(self.uri)

    def __repr__(self) -> str:
        return f"Folder({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self._jvm, self._file_system, self._path.getParent())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether this folder directly contains a file or subfolder with the given name."""
        return self._file_system.exists(self._child(name))

    def folders(self) -> list[Folder]:
        """List the direct subfolders, sorted by name."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        paths = [entry.getPath() for entry in entries if entry.isDirectory()]
        subfolders = [Folder(self._jvm, self._file_system, path) for path in paths]
        return sorted(subfolders, key=lambda folder: folder.name)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        return (
            sorted(entry.getPath().getName() for entry in self._matching(pattern))
            if self.exists()
            else []
        )

    def count(self, pattern: str) -> int:
        """Count the direct children whose names match a glob pattern."""
        return len(self._matching(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read(self, name: str) -> bytes:
        """Read a small file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.draft")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._child(name)):
            raise OSError(f"could not write {name} in {self.uri}")

    def move_files(self, pattern: str, target: Folder) -> None:
        """Move files matching a glob pattern to `target`, non-recursively. Existing files are never overwritten."""
        for entry in self._matching(pattern):
            name = entry.getPath().getName()
            self._file_system.mkdirs(target._path)
            if target.has(name) or not self._file_system.rename(
                entry.getPath(), target._child(name)
            ):
                raise OSError(f"could not move {name} from {self.uri} to {target.uri}")

    def create(self) -> Folder:
        """Create the folder, raising FileExistsError if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")
        _created_by_this_process.add(self.uri)
        return self

    def discard(self) -> bool:
        """Recursively delete the folder if this process created it. Return whether it was deleted."""
        if self.uri not in _created_by_this_process:
            return False
        deleted = self._file_system.delete(self._path, True)
        descendant_uris = [
            uri
            for uri in tuple(_created_by_this_process)
            if uri.startswith(f"{self.uri}/")
        ]
        _created_by_this_process.difference_update([self.uri, *descendant_uris])
        return deleted

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def _matching(self, pattern: str):
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return self._file_system.listStatus(self._path, glob_filter)
