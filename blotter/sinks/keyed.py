"""A parquet table keyed by one column, split into hash buckets.

Upserts rewrite only the buckets a batch touches, so merging a small batch into
a large table costs the size of the touched buckets, not of the table. Files are
never changed in place: a merge writes its buckets into a folder of its own and
then adds a version that names the folder of every bucket. A merge stopped at any
point therefore loses nothing, and readers always see whole merges.

One table can follow another: it remembers which data of the other table each of
its buckets was built from, and rebuilds exactly those that changed since, also
after a run that stopped between the two.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.sinks.versions import VersionedFolder

BUCKET = "bucket"

# Buckets per keyed table. A bucket is the unit a merge rewrites and one
# writer task; size it so a bucket holds a few hundred megabytes (thousands
# of buckets for a table of many terabytes).
DEFAULT_BUCKETS = 16


class KeyedTable(VersionedFolder):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        buckets: int = DEFAULT_BUCKETS,
        writers_per_bucket: int = 1,
    ):
        super().__init__(spark, path)
        self.key = key
        self.buckets = buckets
        self.writers_per_bucket = writers_per_bucket
        self._written: list[str] = []

    def _state(self) -> dict:
        """The latest version: schema, bucket count, each bucket's folder and what it was built from."""
        version = self.version()
        if version is None:
            return {"schema": None, "buckets": self.buckets, "folders": {}, "built_from": {}}
        return json.loads(self._text(version))

    def exists(self) -> bool:
        return self.version() is not None

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def read(self) -> DataFrame:
        """All rows, without the bucket column."""
        state = self._state()
        if state["schema"] is None:
            raise FileNotFoundError(f"no table was written to {self.path}")
        return self._rows(state, list(state["folders"]))

    def read_buckets(self, buckets: list[str]) -> DataFrame:
        """The rows of some buckets, without the bucket column."""
        return self._rows(self._state(), buckets)

    def _rows(self, state: dict, buckets: list[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        paths = [f"{self.path}/{state['folders'][b]}/{BUCKET}={b}" for b in buckets if state["folders"].get(b)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)

    def _write(self, rows: DataFrame, replaced: list[str] | None = None, built_from: dict | None = None) -> None:
        """Write rows carrying their bucket and let a new version name them.

        ``replaced`` are the buckets that the rows are all of, also those they
        leave empty; by default the buckets that occur in them.
        """
        before = self._state()
        if before["buckets"] != self.buckets:
            raise ValueError(f"{self.path} has {before['buckets']} buckets, not {self.buckets}")
        folder = f"data-{uuid.uuid4().hex}"
        if self.writers_per_bucket > 1:
            # Several writers per bucket, split by a hash of the whole row, for
            # tables where one key can hold a large share of the rows.
            salt = F.pmod(F.xxhash64(*[c for c in rows.columns if c != BUCKET]), F.lit(self.writers_per_bucket))
            dealt = rows.repartition(self.buckets * self.writers_per_bucket, F.col(BUCKET), salt)
        else:
            # By bucket, but a large bucket is split among several writers, so
            # that none has to sort more than a fixed share of the table.
            dealt = rows.hint("rebalance", F.col(BUCKET))
        dealt.write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        self._written.append(folder)
        marker = f"/{BUCKET}="
        filled = {p.rsplit(marker, 1)[1] for p in self._fs().list(f"{self.path}/{folder}") if marker in p}
        folders = before["folders"] | {b: folder if b in filled else None for b in {*filled, *(replaced or [])}}
        state = {
            "schema": rows.drop(BUCKET).schema.jsonValue(),
            "buckets": self.buckets,
            "folders": folders,
            "built_from": before["built_from"] | (built_from or {}),
        }
        self._add_version(json.dumps(state))
        self._drop_superseded({*folders.values(), *before["folders"].values()})

    def _drop_superseded(self, needed: set) -> None:
        """Remove folders that this object wrote and that neither of the last two versions names."""
        for folder in [f for f in self._written if f not in needed]:
            self._fs().delete(f"{self.path}/{folder}")
            self._written.remove(folder)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert: ``combine`` reduces old rows of the touched buckets plus the batch.

        ``combine`` receives rows with the key, the table's columns and the
        bucket column and must return rows of the same shape. A combine that
        is idempotent (a max, a distinct) makes re-applying a batch a no-op.
        """
        if not self.exists():
            self._write(combine(self.with_bucket(batch)))
            return
        # The batch is read twice (touched buckets, then the merge): keep it.
        batch = self.with_bucket(batch).persist()
        try:
            # At most ``buckets`` small numbers.
            touched = [str(r[0]) for r in batch.select(BUCKET).distinct().collect()]
            if touched:
                old = self.with_bucket(self.read_buckets(touched))
                self._write(combine(old.unionByName(batch)), touched)
        finally:
            batch.unpersist()

    def replace_buckets(self, rows: DataFrame) -> None:
        """Replace the buckets present in ``rows`` with exactly those rows."""
        self._write(self.with_bucket(rows))

    def follow(self, source: KeyedTable, build: Callable[[DataFrame], DataFrame]) -> None:
        """Rebuild the buckets whose rows in ``source`` changed since they were last built.

        ``build`` turns all rows of some buckets of ``source`` into this table's
        rows of the same buckets. Both tables share their key and bucket count.
        """
        now, built_from = source._state()["folders"], self._state()["built_from"]
        stale = [b for b, folder in now.items() if b not in built_from or built_from[b] != folder]
        if stale or not self.exists():
            rows = self.with_bucket(build(source.read_buckets(stale)))
            self._write(rows, stale, {b: now[b] for b in stale})
