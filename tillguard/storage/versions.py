"""Versioned outputs with atomic commits.

Data is always written to a new subdirectory and becomes part of the output once a small, numbered
manifest references it. An interrupted job therefore leaves the previous version intact, and readers
are isolated from writes. Nothing is deleted automatically: directories that the latest manifest
does not reference can be removed under the owner's retention policy.
"""

import json
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession

from tillguard.errors import InputError
from tillguard.storage.files import Location

_DATA_PREFIX = "data-"


class VersionedFolder:
    """An output directory as of its latest manifest when opened. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self.version = self._count_versions()
        self.manifest: dict | None = None
        if self.version:
            self.manifest = json.loads(
                self._manifest_file(self.version - 1).read_text()
            )

    @staticmethod
    def new_name() -> str:
        """Generate a unique subdirectory name for a write attempt."""
        return f"{_DATA_PREFIX}{uuid4().hex}"

    def resolve(self, name: str) -> str:
        return f"{self.path}/{name}"

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by older versions and interrupted runs.

        They are safe to delete once no job is running.
        """
        if self.manifest is None:
            raise InputError(f"Nothing is stored at {self.path}.")
        names = Location(self._spark, self.path).child_names()
        manifest_json = json.dumps(self.manifest)
        unreferenced = (
            name
            for name in names
            if name.startswith(_DATA_PREFIX) and name not in manifest_json
        )
        return sorted(map(self.resolve, unreferenced))

    def publish(self, manifest: dict) -> None:
        """Commit ``manifest`` as the latest version. Fails if another writer committed first."""
        self._manifest_file(self.version).create_text(json.dumps(manifest, indent=1))
        self.version += 1
        self.manifest = manifest

    def _manifest_file(self, version: int) -> Location:
        return Location(self._spark, f"{self.path}/_versions/{version:010d}.json")

    def _count_versions(self) -> int:
        def is_unpublished(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 0
        while not is_unpublished(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unpublished
        )
