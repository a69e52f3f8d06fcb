"""Crash-safe commit protocol for replacing files in a plain Parquet directory.

New files are written to a hidden staging directory. Publishing a manifest is the commit point,
after which the superseded files are moved out and the staged files are moved in. If a job is
interrupted, the remaining moves are completed the next time the table is opened. Superseded files
are retained until their owner deletes them.
"""

import posixpath
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from tillguard.storage.files import Location, ManagedFolder
from tillguard.storage.versions import VersionedFolder

Files = list[str]

# File names are prefixed with the version that added them, so they sort in commit order.
DATA_FILE_PATTERN = "v[0-9]*.parquet"
_INCOMING = "_incoming"
_SUPERSEDED = "_superseded"


class TableFolder(VersionedFolder):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._root = Location(spark, self.path)
        commit = (self.manifest or {}).get("change")
        if commit and self._at(f"{_INCOMING}/{commit['name']}").exists():
            self._move_files(**commit)

    def change(
        self, write_fn: Callable[[str], None], superseded: Files | None, metadata: dict
    ) -> None:
        """Commit the output of ``write_fn``, replacing the ``superseded`` files (all if None)."""
        staging_dir = ManagedFolder(self._spark, self.resolve(_INCOMING), "change")
        write_fn(f"{staging_dir.path}/rows")
        commit = {
            "name": posixpath.basename(staging_dir.path),
            "superseded": superseded,
        }
        self.publish(metadata | {"change": commit})
        self._move_files(**commit)
        staging_dir.remove()

    def unused_folders(self) -> list[str]:
        stale_dirs = self._root.glob(f"{{{_INCOMING},{_SUPERSEDED}}}/*")
        return super().unused_folders() + sorted(map(self.resolve, stale_dirs))

    def _move_files(self, name: str, superseded: Files | None) -> None:
        prefix = f"v{self.version:010d}"
        staging_path = f"{_INCOMING}/{name}/rows"
        if superseded is None:
            existing_files = _list_files(self._root, DATA_FILE_PATTERN)
            superseded = [
                file for file in existing_files if posixpath.basename(file) < prefix
            ]
        for file in superseded:
            self._root.move(file, f"{_SUPERSEDED}/{prefix}/{posixpath.basename(file)}")
        for file in _list_files(self._at(staging_path), "part-*.parquet"):
            target = posixpath.join(
                posixpath.dirname(file), f"{prefix}-{uuid4().hex}.parquet"
            )
            self._root.move(f"{staging_path}/{file}", target)

    def _at(self, name: str) -> Location:
        return Location(self._spark, self.resolve(name))


def _list_files(folder: Location, pattern: str) -> Files:
    return folder.glob(pattern) + folder.glob(f"*=*/{pattern}")
