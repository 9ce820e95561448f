"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles. 128 minima sketch each set:
groups of five minima form the band keys that bring similar documents
together, and the two lowest bits of every minimum, packed into four words,
stay as its signature. Counting equal bits estimates the similarity of two
documents (corrected for bits that agree by chance); pairs that could reach
the threshold are confirmed on their full shingle sets.

Documents of equal shingle sets are one node from the start, so thousands of
copies cost as much as one. Buckets are compared in blocks of bounded size,
and a block returns only links that connect something new.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from blotter.llm.components import connected_components
from blotter.llm.scratch import Scratch, free_name, hinted, read_documents

SHINGLE = 5
PERCENT = 85

PERMUTATIONS = 128
BITS = 2
BANDS, ROWS = 25, 5  # a pair at the threshold shares no band once in two million times
BLOCK = 1_000

_MULTIPLIERS = np.random.default_rng(20210309).integers(0, 1 << 31, PERMUTATIONS, np.uint32) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)

# The estimate's standard deviation at the threshold, from agreement by chance.
_CHANCE = 0.5**BITS


def _lowest_estimate(percent: int) -> float:
    """The estimate a pair at the threshold stays above, but for once in millions of pairs."""
    agree = percent / 100 * (1 - _CHANCE) + _CHANCE
    return percent / 100 - 5 * (agree * (1 - agree) / PERMUTATIONS) ** 0.5 / (1 - _CHANCE)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text.

    Words are separated by white space (space and \\t to \\r) and compared with
    A-Z in lower case. A text of fewer words is one shingle; one without words
    has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mixed(total + hashes[i : i + len(total)])
    return np.unique(total)


def _sketch(text: str | None) -> tuple:
    """Set size, identity of the set, packed low bits and band keys."""
    shingles = shingle_hashes(text)
    if not len(shingles):
        return 0, None, None, None, []
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(minima, (_MULTIPLIERS[:, None] * x[None, i : i + 2048]).min(axis=1), out=minima)
    bits = [np.packbits((minima >> np.uint32(b)) & np.uint32(1) > 0) for b in range(BITS)]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in minima[: BANDS * ROWS].reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = _mixed(keys + column)
    identity = (int(np.bitwise_xor.reduce(shingles).view(np.int64)), int(_mixed(shingles).sum().view(np.int64)))
    return len(shingles), *identity, np.concatenate(bits).tobytes(), keys.view(np.int64)


@F.pandas_udf(
    StructType(
        [
            StructField("n_shingles", LongType()),
            StructField("set_a", LongType()),
            StructField("set_b", LongType()),
            StructField("bits", BinaryType()),
            StructField("bands", ArrayType(LongType())),
        ]
    )
)
def _sketches(texts: pd.Series) -> pd.DataFrame:
    columns = ["n_shingles", "set_a", "set_b", "bits", "bands"]
    return pd.DataFrame([_sketch(t) for t in texts], columns=columns).astype({"set_a": "Int64", "set_b": "Int64"})


def _estimates(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of every pair of signatures, corrected for chance agreement."""
    differ = np.zeros((len(bits), len(others), bits.shape[2]), np.uint64)
    for plane in range(BITS):
        differ |= bits[:, None, plane] ^ others[None, :, plane]
    agree = 1 - np.bitwise_count(differ).sum(axis=2, dtype=np.int32) / PERMUTATIONS
    return (agree - _CHANCE) / (1 - _CHANCE)


def _link_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Confirmed links that join the rows of one block (or of two, across them) into trees."""
    rows = rows.sort_values("node", ignore_index=True)
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), BITS, -1)
    sides = rows["side"].to_numpy()
    left = np.flatnonzero(sides == sides.min())
    right = np.flatnonzero(sides == sides.max())
    estimates = _estimates(bits[left], bits[right])
    at = np.argwhere(estimates >= _lowest_estimate(percent))
    at = at[np.argsort(-estimates[at[:, 0], at[:, 1]], kind="stable")]
    root = list(range(len(rows)))
    sets: dict[int, np.ndarray] = {}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def shingles(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_hashes(rows["text"][i])
        return sets[i]

    links = []
    for i, j in zip(left[at[:, 0]].tolist(), right[at[:, 1]].tolist()):
        if find(i) == find(j):
            continue
        a, b = shingles(i), shingles(j)
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            continue
        shared = len(np.intersect1d(a, b, assume_unique=True))
        if 100 * shared >= percent * (len(a) + len(b) - shared):
            root[find(j)] = find(i)
            links.append((rows["node"][i], rows["node"][j]))
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicates(
    docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if at least ``percent`` % of the union of their shingle
    sets is shared; ``component_id`` is the smallest key reachable over links,
    and the document holding it is kept. Documents without words are linked with
    nothing. A document without a key is kept and has no component. Rows that
    repeat a key are one document.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sketches = scratch.keep(
        docs.select(F.col(key).cast("long").alias("node"), _sketches(F.col(text)).alias("s")).select("node", "s.*"),
        "sketches",
    )
    classes = (
        sketches.where("n_shingles > 0 and node is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("node").alias("class"), F.min("bits").alias("bits"), F.first("bands").alias("bands"))
    )
    classes = scratch.keep(classes, "classes")

    # Buckets with company. Similar documents usually meet in many bands, so of
    # buckets with the same members only one is compared.
    banded = classes.select(F.col("class").alias("node"), F.explode("bands").alias("band"))
    shared = (
        banded.groupBy("band")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min("band").alias("band"))
    )
    shared = scratch.keep(shared.select("band", "n"), "buckets")
    members = scratch.keep(
        banded.join(hinted(shared, shared.count()), "band").select("band", "n", "node").distinct(), "members"
    )

    # A large bucket is split into blocks, and every pair of blocks is compared.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("node"), blocks), F.col("other")
    members = members.select("band", "node", own.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    members = members.select(
        "node", "side", F.xxhash64("band", F.least("side", other), F.greatest("side", other)).alias("block")
    )
    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    signatures = classes.select(F.col("class").alias("node"), "bits")
    rows = members.join(signatures, "node")
    links = (
        texts.join(hinted(rows, rows.count() // 4), "node")
        .groupBy("block")
        .applyInPandas(lambda rows: _link_block(rows, percent), "a long, b long")
    )
    components = connected_components(links, scratch)

    found = classes.select("set_a", "set_b", "class").join(
        components.withColumnRenamed("node", "class"), "class", "left"
    )
    found = found.select("set_a", "set_b", F.coalesce("component", "class").alias("found"))
    component = F.when(F.col("node").isNotNull(), F.coalesce("found", "node"))
    return (
        sketches.join(found, ["set_a", "set_b"], "left")
        .select(F.col("node").alias(key), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents whose near copy with a smaller key stays."""
    gone = near_duplicates(docs, percent, key, text).where("not kept").select(F.col(key).alias(free_name(docs, "gone")))
    gone = Scratch(docs.sparkSession, "near-duplicates").keep(gone.distinct(), "gone")
    return docs.join(hinted(gone, gone.count()), F.col(key).cast("long") == gone[gone.columns[0]], "left_anti")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate documents at a similarity of 0.85."""
    return near_duplicates(read_documents(spark, tables_dir).select("doc_id", "text"))
