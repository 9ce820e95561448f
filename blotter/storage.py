"""Shared storage for tables the jobs persist, and file moves on the cluster filesystem.

Persisted outputs (deduplicated case tables, merged totals, stream
checkpoints, exports) live under the session's ``spark.checkpoint.dir``,
which on a cluster names a shared folder every executor can reach. Only in
local mode, and only when the setting is unset, is a private temporary folder
chosen instead.

File operations go through the Hadoop FileSystem of the path, so they work
the same on HDFS, object stores and the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if this is local mode."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; name a shared folder for persisted tables"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/blotter/{purpose}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Thin access to the Hadoop filesystem that holds a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._conf = conf
        fs = self._Path(path).getFileSystem(conf)
        # The local filesystem keeps checksum side files next to data files;
        # moves and markers go through its raw form so none are left behind.
        checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
        if checksummed.isInstance(fs):
            fs = fs.getRawFileSystem()
        self._fs = fs

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._Path(src), self._Path(dst)))

    def replace(self, src: str, dst: str) -> None:
        """Atomically move ``src`` onto ``dst``, replacing a file already there."""
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        self._context(dst).rename(self._Path(src), self._Path(dst), options)

    def _context(self, path: str):
        return self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._Path(path).toUri(), self._conf)

    def list(self, path: str) -> list[str]:
        return [s.getPath().toString() for s in self._fs.listStatus(self._Path(path))]

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def publish_text(self, path: str, text: str) -> None:
        """A new small file that appears complete or not at all; fails if it exists already."""
        draft = f"{path}.{uuid.uuid4().hex}"
        self.write_text(draft, text)
        options = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        self._context(path).rename(self._Path(draft), self._Path(path), options)

    def set_modified(self, path: str, micros: int) -> None:
        """Set a file's modification time, in microseconds since the epoch."""
        self._fs.setTimes(self._Path(path), micros // 1000, -1)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
