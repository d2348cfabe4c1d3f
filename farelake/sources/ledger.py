"""Track which version of each input (a month or a file) a job has processed."""

import hashlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from farelake.sources.storage import Storage


def compute_version(*inputs: object) -> str:
    """Hash plain values or dataclasses into a version string for change detection."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


class VersionManifest:
    """A small JSON file that maps input names to their processed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._storage = Storage(spark)
        self._path = path
        self._versions = self._storage.read_json(path, default={})

    @property
    def is_blank(self) -> bool:
        """Whether no input is recorded as processed."""
        return not any(self._versions.values())

    @contextmanager
    def advancing_to(self, versions: Mapping[str, str]) -> Iterator[list[str]]:
        """Yield the added, changed or removed inputs, and commit `versions` on success.

        These inputs are marked as pending while the block runs. After a failure they are
        yielded again, even if they have since reverted to their previous versions.
        """
        changed_keys = sorted(
            {key for key, _ in self._versions.items() ^ versions.items()}
        )
        self.record(self._versions | dict.fromkeys(changed_keys))
        yield changed_keys
        self.record(dict(versions))

    def clear(self) -> None:
        """Remove all entries from the manifest."""
        self.record({})

    def record(self, versions: dict[str, str | None]) -> None:
        """Replace the manifest's contents with `versions`."""
        if versions != self._versions:
            self._storage.write_json(self._path, versions)
            self._versions = versions
