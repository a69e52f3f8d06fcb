"""Inject a failure just before a job publishes one of its outputs."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillguard.storage.versions import VersionedFolder


@contextmanager
def stopped_before_publishing(output: str) -> Iterator[None]:
    """Inject a failure between writing and publishing ``output``, and expect the block to raise."""
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder: VersionedFolder, manifest: dict) -> None:
        if folder.path.endswith(f"/{output}"):
            raise RuntimeError("stopped on purpose")
        original_publish(folder, manifest)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(VersionedFolder, "publish", publish_or_fail)
        yield
