"""Numbered versions of a folder's content.

A version is a folder ``v000001`` holding one small text, ``_COMMITTED``, that
says where the version's data lies. The text is written under another name and
renamed, so a version is either complete or absent, and a writer stopped at any
point leaves the version before it in place. One writer at a time is expected; a
second one that picked the same number fails instead of replacing the first.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from blotter.storage import FileSystem

_VERSION = re.compile(r"/v(\d{6,})$")


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def version(self) -> int | None:
        """Number of the latest complete version."""
        fs = self._fs()
        if not fs.exists(self.path):
            return None
        done = []
        for entry in fs.list(self.path):
            m = _VERSION.search(entry.rstrip("/"))
            if m and fs.exists(f"{entry}/_COMMITTED"):
                done.append(int(m.group(1)))
        return max(done) if done else None

    def _text(self, version: int) -> str:
        return self._fs().read_text(f"{self.path}/v{version:06d}/_COMMITTED")

    def _add_version(self, text: str) -> int:
        version = (self.version() or 0) + 1
        self._fs().publish_text(f"{self.path}/v{version:06d}/_COMMITTED", text)
        return version
