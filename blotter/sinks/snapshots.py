"""Small tables published as numbered snapshots.

Each publish writes its data into a folder of its own and then adds a version
that names this folder; readers take the latest version. A run that stops before
that leaves the previous version in place and does not hinder the next one.
Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from blotter.sinks.versions import VersionedFolder


class SnapshotTable(VersionedFolder):
    def read(self, part: str = "data") -> DataFrame | None:
        v = self.version()
        if v is None:
            return None
        # Versions written before markers named a folder hold their data themselves.
        data = self._text(v) or f"v{v:06d}"
        return self.spark.read.parquet(f"{self.path}/{data}/{part}")

    def publish(self, parts: dict[str, DataFrame]) -> int:
        """Write every named part into a new version, then mark it committed."""
        data = f"data-{uuid.uuid4().hex}"
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{self.path}/{data}/{name}")
        return self._add_version(data)
