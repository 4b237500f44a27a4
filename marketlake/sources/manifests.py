"""Versioned JSON manifests. The latest version points to a table's current data."""

from __future__ import annotations

import itertools
import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from marketlake.errors import ConcurrentWriteError
from marketlake.sources.filesystem import HadoopFileSystem


@dataclass(frozen=True)
class ManifestStore:
    """Reads and publishes a table's manifests.

    Writers put data in a new folder and publish the manifest last, so interrupted writes are safe.
    """

    spark: SparkSession
    folder: str

    def newest(self) -> dict[str, Any] | None:
        """Return the latest manifest, or None if there is none.

        Versions are contiguous, so an exponential search finds it without listing the folder.
        """
        fs = HadoopFileSystem(self.spark)

        def is_missing(version: int) -> bool:
            return not fs.exists(self._path(version))

        upper_bound = next(
            filter(is_missing, (2**power for power in itertools.count()))
        )
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            json.loads(fs.read(self._path(latest_version))) if latest_version else None
        )

    def publish(self, manifest: dict[str, Any]) -> None:
        """Publish a manifest. Its ``version`` must be the latest version plus one."""
        content = json.dumps(manifest).encode()
        try:
            HadoopFileSystem(self.spark).publish(
                self._path(manifest["version"]), content
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another writer was first in {self.folder}"
            ) from error

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"
