"""Removing passages that occurred earlier in the corpus, byte by byte.

Every 100-byte window is assigned to an anchor inside it, chosen by content
alone, so equal windows of different documents have equal anchors. Segments
(the windows of one anchor) are brought together by anchor; equal segments are
one entry from the start. Different segments of one anchor are indexed together
in a run-compressed Burrows-Wheeler transform, their matching statistics are
streamed against it, and every window found at an earlier place is removed.
An anchor with very many different segments, as in a line that much of the corpus
shares, is not indexed: longer anchors, which reach into the text around the line,
part these segments until few of them have one in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from blotter.llm.run_index import RunIndex
from blotter.llm.scratch import Scratch, hinted, read_documents

WINDOW = 100
ANCHOR = 32
SLICE = 1 << 20
BUCKET = 12_000  # segments indexed together, about two megabytes of text
CROWDED = 1_000  # different segments of one anchor that are still indexed

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = StructType(
    [StructField("anchor", LongType()), StructField("segment", LongType()), StructField("start", LongType()), StructField("length", LongType())]
)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = (left * _MIX) ^ (left >> np.uint64(32))
    x = (x + right) * _MIX
    return x ^ (x >> np.uint64(29))


def segments(data: bytes, size: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Anchor (of ``size`` bytes), identity, start and length of the segments that hold the windows of ``data``."""
    parts = []
    for begin in range(0, max(0, len(data) - WINDOW + 1), SLICE):
        letters = np.frombuffer(data, np.uint8, min(SLICE + WINDOW - 1, len(data) - begin), begin).astype(np.uint64)
        hashes = letters + np.uint64(1)
        width, anchors = 1, None
        while width < 64:
            hashes = _joined(hashes[:-width], hashes[width:])
            width *= 2
            if width <= size < 2 * width:  # two overlapping strings make a longer one
                anchors = _joined(hashes[: len(letters) - size + 1], hashes[size - width :]) if size > width else hashes
        windows = _joined(hashes[: len(letters) - WINDOW + 1], hashes[WINDOW - 64 :])
        # The lowest anchor hash in each window, the leftmost if several are equal.
        low = (anchors & ~np.uint64(2 * SLICE - 1)) | np.arange(len(anchors), dtype=np.uint64)
        span, choices = 1, WINDOW - size + 1
        while 2 * span <= choices:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        low = np.minimum(low[: len(windows)], low[choices - span :])
        at = (low & np.uint64(2 * SLICE - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], len(at)] - 1
        length = last - first + WINDOW
        identity = _joined(windows[first], windows[last] + length.astype(np.uint64))
        parts.append((anchors[at[first]].view(np.int64), identity.view(np.int64), first + begin, length))
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else (np.empty(0, np.int64),) * 4


def _listed(found: list[tuple[np.ndarray, ...]]) -> pa.Array:
    columns = [pa.array(np.concatenate(c) if len(found) else np.empty(0, np.int64), pa.int64()) for c in zip(*found)]
    offsets = np.r_[0, np.cumsum([len(f[0]) for f in found])].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, [f.name for f in _SEGMENT.fields]))


@F.arrow_udf(ArrayType(_SEGMENT))
def _segments(texts: pa.Array) -> pa.Array:
    return _listed([segments(t.encode()) for t in texts.to_pylist()])


@F.arrow_udf(ArrayType(_SEGMENT))
def _parts(contents: pa.Array, sizes: pa.Array) -> pa.Array:
    return _listed([segments(c, n) for c, n in zip(contents.to_pylist(), sizes.to_pylist())])


@F.arrow_udf(ArrayType(LongType()))
def _anchors(texts: pa.Array) -> pa.Array:
    return pa.array([segments(t.encode())[0] for t in texts.to_pylist()], pa.list_(pa.int64()))


def earlier_windows(parts: list[bytes]) -> list[np.ndarray]:
    """For each part, which of its windows also start at an earlier place in the parts."""
    letters = [np.frombuffer(p, np.uint8).astype(np.int16) + 1 for p in parts]
    lengths = np.array([len(x) for x in letters])
    text = np.concatenate([np.r_[x, 0].astype(np.int16) for x in letters])
    begin = np.cumsum(lengths + 1) - lengths - 1
    index = RunIndex(text, WINDOW)
    out = []
    for i in range(0, len(parts), 4096):
        group = range(i, min(i + 4096, len(parts)))
        width = max(lengths[i : i + 4096])
        patterns = np.zeros((len(group), width), np.int16)
        for row, k in enumerate(group):
            patterns[row, width - lengths[k] :] = letters[k]
        matched, rows = index.match(patterns)
        # Places in the text of all pattern positions that begin a whole window.
        own = (begin[i : i + 4096] - width + lengths[i : i + 4096])[:, None] + np.arange(width)
        repeated = matched >= WINDOW
        repeated[repeated] = index.first_occurrence(rows[repeated]) < own[repeated]
        out += [repeated[row, width - lengths[k] : width - WINDOW + 1] for row, k in enumerate(group)]
    return out


def _index_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges to remove from the first occurrences of different segments."""
    rows = rows.sort_values(["key", "start"], ignore_index=True)
    keys, begins, ends = [], [], []
    for i, repeated in enumerate(earlier_windows(list(rows["content"]))):
        edge = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
        begins.append(rows["start"][i] + edge[::2])
        ends.append(rows["start"][i] + edge[1::2] + WINDOW - 1)
        keys.append(np.full(len(edge) // 2, rows["key"][i]))
    return pd.DataFrame({"key": np.concatenate(keys), "begin": np.concatenate(begins), "end": np.concatenate(ends)})


_SPANS = ArrayType(StructType([StructField("begin", LongType()), StructField("end", LongType())]))


@F.arrow_udf(_SPANS)
def _merged(spans: pa.Array) -> pa.Array:
    """Overlapping and touching ranges of each document joined."""
    out = []
    for document in spans:
        begin, end = (np.asarray(document.values.field(f)) for f in ("begin", "end"))
        order = np.argsort(begin, kind="stable")
        begin, reach = begin[order], np.maximum.accumulate(end[order])
        first = np.r_[True, begin[1:] > reach[:-1]]
        last = np.r_[first[1:], True]
        out.append([{"begin": b, "end": e} for b, e in zip(begin[first].tolist(), reach[last].tolist())])
    return pa.array(out, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))


@F.arrow_udf(BinaryType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, removed in zip(texts.to_pylist(), spans.to_pylist()):
        data = (text or "").encode()
        edges = [0, *(x for s in removed or [] for x in (s["begin"], s["end"])), len(data)]
        out.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
    return pa.array(out, pa.binary())


def _several(variants: DataFrame) -> DataFrame:
    """Anchors with different segments, and whether these are too many to be indexed together."""
    several = variants.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    return several.select("anchor", (F.col("n") > CROWDED).alias("crowded"))


def _parted(contents: DataFrame, size: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Segments cut again by anchors of ``size`` bytes: ranges of later copies, and first occurrences still to be compared."""
    parts = contents.select("key", F.col("start").alias("from"), "content", F.inline(_parts("content", F.lit(size))))
    content = F.substring(F.col("content"), F.col("start").cast("int") + 1, F.col("length").cast("int"))
    parts = parts.select("anchor", "segment", "key", (F.col("from") + F.col("start")).alias("start"), content.alias("content"))
    parts = scratch.keep(parts, "parts")
    first = F.min(F.struct("key", "start", "content")).alias("first")
    variants = scratch.keep(parts.groupBy("anchor", "segment").agg(first, F.count("*").alias("n")), "variants")
    copies = parts.join(variants.where("n > 1").select("anchor", "segment", "first"), ["anchor", "segment"])
    copies = copies.where("key != first.key or start != first.start")
    copies = copies.select("key", F.col("start").alias("begin"), (F.col("start") + F.length("content")).alias("end"))
    left = variants.join(_several(variants), "anchor").select("anchor", "crowded", "first.*")
    return copies, scratch.keep(left, "contents")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` (byte ranges) and ``kept`` (the other bytes) of every row.

    A byte goes if a 100-byte string that covers it also starts earlier: in a
    document of smaller key, or earlier in the same one. Matches never cross
    documents. A null text is empty. Rows without a key keep everything, and
    rows that repeat a key are one document.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    usable = texts.where("key is not null and text is not null")

    # The anchors grow with the corpus, so they are always joined by a shuffle.
    every = usable.select("key", F.inline(_segments("text")))
    shared = usable.select(F.explode(_anchors("text")).alias("anchor")).groupBy("anchor").agg(F.count("*").alias("n"))
    shared = scratch.keep(shared.where("n > 1").select("anchor"), "anchors")
    places = scratch.keep(every.join(shared, "anchor"), "places")
    variants = places.groupBy("anchor", "segment").agg(F.min(F.struct("key", "start")).alias("first"), F.max("length").alias("length"))
    variants = scratch.keep(variants, "variants")

    # Later copies of a segment go whole.
    copies = places.join(variants.select("anchor", "segment", "first"), ["anchor", "segment"]).where(
        F.struct("key", "start") != F.col("first")
    )
    copies = copies.select("key", F.col("start").alias("begin"), (F.col("start") + F.col("length")).alias("end"))

    # First occurrences are compared where an anchor has different segments.
    compared = scratch.keep(variants.join(_several(variants), "anchor").select("anchor", "crowded", "first.*", "length"), "compared")
    n, n_crowded = compared.agg(F.count("*"), F.count_if("crowded")).first()
    content = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("length").cast("int"))
    contents = usable.join(hinted(compared, n), "key").select("anchor", "crowded", "key", "start", content.alias("content"))
    few, anchor_size = contents.where("not crowded").withColumn("level", F.lit(ANCHOR)), ANCHOR
    while n_crowded:
        # This ends at the latest with anchors as long as the window, as their segments are all equal.
        anchor_size = WINDOW - (WINDOW - anchor_size) // 4
        later, contents = _parted(contents.where("crowded"), anchor_size, scratch)
        copies = copies.unionByName(later)
        few = few.unionByName(contents.where("not crowded").withColumn("level", F.lit(anchor_size)))
        n -= n_crowded
        added, n_crowded = contents.agg(F.count("*"), F.count_if("crowded")).first()
        n += added
    buckets = F.pmod(F.xxhash64("anchor"), F.lit(n // BUCKET + 1)).alias("bucket")
    # Equal windows have anchors of the same length, so each length is indexed on its own.
    indexed = few.select("level", buckets, "key", "start", "content").groupBy("level", "bucket")
    indexed = indexed.applyInPandas(_index_bucket, "key long, begin long, end long")
    removed = copies.unionByName(indexed).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    removed = scratch.keep(removed.select("key", _merged("spans").alias("removed")), "removed")
    size = removed.agg(F.coalesce(F.sum(F.size("removed") + 1), F.lit(0))).first()[0]
    return texts.join(hinted(removed, size), "key", "left").select(
        F.col("key").alias(key),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array().cast(_SPANS)).alias("removed"),
        _without("text", "removed").alias("kept"),
    )


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurred earlier, and a digest of the rest."""
    found = remove_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
