"""Folder operations on any Hadoop-compatible file system.

Output is written to a hidden staging folder and renamed when complete. Like Spark's streaming checkpoints,
this requires atomic directory renames. A run deletes only the folders it created. Output published by an earlier
run may be archived but is never deleted, and all other data is left untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Archive folder for outdated output from earlier runs. Spark ignores names that start with an underscore.
SUPERSEDED = "_superseded"

_MADE_BY = "_made-by-"
_MADE_BY_THIS_RUN = f"{_MADE_BY}{uuid.uuid4().hex}"


class Folder:
    """A path accessed using the session's Hadoop configuration. ``folder / name`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None if the path is a folder."""
        fs, path = self._locate()
        status = fs.getFileStatus(path)
        return status.getLen() if status.isFile() else None

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the files and subfolders that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matching(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern without fetching each name from the JVM."""
        return len(self._matching(pattern))

    def numbers(self, key: str) -> list[int]:
        """Return the partition values of the ``<key>=<number>`` subfolders in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{key}=*"))

    def move_to(self, target: Folder) -> None:
        """Rename the folder; the target must not exist."""
        fs, path = self._locate()
        if target.exists() or not fs.rename(path, target._locate()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> Folder:
        """Call ``write_fn`` with a staging path, then atomically rename that path to subfolder ``name``.

        If the subfolder already exists from an earlier attempt, it is left unchanged. ``write_fn`` still runs,
        because a stateful stream requires every batch to be consumed.
        """
        staging_dir = OwnedFolder(self, "_draft")
        try:
            write_fn(staging_dir.path)
            self.adopt(staging_dir, name)
        finally:
            staging_dir.remove()
        return self / name

    def adopt(self, staging_dir: Folder, name: str) -> bool:
        """Mark ``staging_dir`` as owned by this run and move it to subfolder ``name``.

        Return False if that subfolder already exists.
        """
        if (self / name).exists():
            return False
        self.create()
        (staging_dir / _MADE_BY_THIS_RUN).create()
        staging_dir.move_to(self / name)
        return True

    def retire(self, subfolder: str | None = None) -> None:
        """Delete or archive a published folder, or only its ``subfolder`` if given.

        Output published by this run is deleted. Output published by an earlier run is moved under ``SUPERSEDED``.
        """
        outdated_dir = self / subfolder if subfolder else self
        if (self / _MADE_BY_THIS_RUN).exists():
            fs, path = outdated_dir._locate()
            fs.delete(path, True)
        elif outdated_dir.exists() and self.count(f"{_MADE_BY}*"):
            parent, _, name = outdated_dir.path.rpartition("/")
            archive_dir = Folder(self.spark, parent) / SUPERSEDED
            archive_dir.create()
            outdated_dir.move_to(archive_dir / f"{name}-{uuid.uuid4().hex}")

    def _matching(self, pattern: str):
        fs, glob_path = (self / pattern)._locate()
        return fs.globStatus(glob_path) or []

    def _locate(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A uniquely named folder that is owned by this run and therefore safe to delete."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        fs, path = self._locate()
        fs.deleteOnExit(path)
