"""Fuzzy deduplication of lines, with DataFrame functions only.

Minima over the hashes of a line's character shingles give eight band keys.
These shingles are long, so that unlike lines hardly ever share a band. Lines that
do share one are compared by their exact sets of 5-character shingles, linked
at a Jaccard similarity of 0.8, and joined into components by a distributed
union-find. The first line of each component stays, the others go.

Equal lines are one node from the start, so a line that millions of documents
share costs one row after the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.scratch import Scratch, free_name, hinted, read_documents

SIMILARITY = 0.8
FEW_WORDS = 8
SHINGLE = 12

# Hashes are spread evenly, so the ones next to a fixed point are as good as
# minima of a hash function of its own. The two hashes after each point, and
# the two before it, make a band. A changed word spoils up to three of these
# shingles: lines that keep two thirds of them miss all eight bands in 1 % of cases.
_POINTS = [-(1 << 63), -(1 << 62), 0, 1 << 62]
BANDS, ROWS = 2 * len(_POINTS), 2

# 64-bit words of the bitmap of a set.
WORDS = 16
MAX_BROADCAST_MARKS = 200_000
# Bands of up to so many lines are compared without bitmaps, which cost more than these few pairs.
SMALL_BAND = 3

_AT_WORDS = rf"(?s)(?<![^ ])(?=(.{{1,{SHINGLE}}}))"
_EVERYWHERE = rf"(?s)(?=(.{{{SHINGLE}}}|^.+))"
_COMPARED = r"(?s)(?=(.{5}|^.+))"


def _with_shingles(lines: DataFrame) -> DataFrame:
    """Adds ``set``: sorted hashes of the 12-character shingles that start at the words of ``content``.

    Lines of few or very long words, as in scripts without spaces, take the
    shingles at every character instead.
    """
    lines = lines.withColumn("starts", F.regexp_extract_all("content", F.lit(_AT_WORDS), F.lit(1)))
    everywhere = F.regexp_extract_all("content", F.lit(_EVERYWHERE), F.lit(1))
    few_starts = (F.size("starts") < FEW_WORDS) | (F.length("content") > 16 * F.size("starts"))
    shingles = F.when(few_starts, everywhere).otherwise(F.col("starts"))
    hashes = F.transform(shingles, lambda s: F.xxhash64(s))
    return lines.withColumn("set", F.sort_array(F.array_distinct(hashes))).drop("starts")


def _with_bands(lines: DataFrame) -> DataFrame:
    """Adds the band keys ``band0`` to ``band7`` of the sorted hashes in ``set``."""
    n = F.size("set")
    below = [F.lit(0), *[F.size(F.filter("set", lambda x, p=p: x < p)) for p in _POINTS[1:]]]
    # The hashes form a ring: the first follows the last.
    lines = lines.select("*", F.concat("set", "set").alias("ring"), *[b.alias(f"below{i}") for i, b in enumerate(below)])
    keys = []
    for i in range(len(_POINTS)):
        after = F.col(f"below{i}") + 1
        before = F.greatest(F.lit(1), n + after - ROWS)
        keys += [F.xxhash64(F.lit(2 * i + k), F.slice("ring", at, ROWS)) for k, at in enumerate((after, before))]
    return lines.withColumns({f"band{b}": key for b, key in enumerate(keys)})


def _similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a < b`` of the marked lines ``x`` and ``y`` that could reach the threshold by their bitmaps."""
    # Bits that only one side has are shingles that the other lacks.
    apart = sum(F.bit_count(F.col(f"x.bits{i}").bitwiseXOR(F.col(f"y.bits{i}"))) for i in range(WORDS))
    total = F.col("x.size") + F.col("y.size")
    pairs = pairs.where(F.col("x.component") != F.col("y.component")).where(total - apart >= similarity * (total + apart))
    return pairs.select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct()


def _with_ends(marked: DataFrame, turn: int, scratch: Scratch) -> DataFrame:
    """Every line of a band with two of its lines, others in every turn."""
    order = F.xxhash64(F.lit(turn), F.col("line"))
    one = F.struct(*[c for c in marked.columns if c != "band"])
    ends = marked.groupBy("band").agg(F.min_by(one, order).alias("low"), F.max_by(one, order).alias("high"))
    ends = scratch.keep(ends, "ends")
    pairs = marked.join(hinted(ends, ends.count(), MAX_BROADCAST_MARKS), "band")
    return pairs.select(one.alias("x"), F.explode(F.array("low", "high")).alias("y"))


def _across(marked: DataFrame) -> DataFrame:
    """All pairs of lines that share a band."""
    x, y = marked.alias("x"), marked.alias("y")
    return x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.line") < F.col("y.line")))


def _open_bands(marked: DataFrame, links: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """The lines of bands that hold several components, and how many pairs across components there are."""
    found = connected_components(links, scratch).withColumnRenamed("node", "line")
    placed = marked.drop("component").join(hinted(found, found.count()), "line", "left")
    placed = scratch.keep(placed.withColumn("component", F.coalesce("component", "line")), "placed")
    parts = placed.groupBy("band", "component").agg(F.count("*").cast("double").alias("n"))
    bands = parts.groupBy("band").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("inside"))
    bands = bands.select("band", ((F.col("n") * F.col("n") - F.col("inside")) / 2).alias("pairs")).where("pairs > 0")
    bands = scratch.keep(bands, "open-bands")
    size = bands.agg(F.count("*"), F.sum("pairs")).first()
    return placed.join(hinted(bands.select("band"), size[0]), "band"), int(size[1] or 0)


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose exact similarity reaches the threshold.

    Texts travel to the pairs, as they are several times smaller than their sets of shingles.
    """
    for end in ("a", "b"):
        own = texts.select(F.col("line").alias(end), F.col("content").alias(f"{end}_text"), F.col("size").alias(f"{end}_size"))
        pairs = pairs.join(own, end)
    total = F.col("a_size") + F.col("b_size")
    # Shared shingles are whole numbers: the small allowance only evens out rounding.
    needed = similarity * total / (1 + similarity) - 1e-6
    shared = F.size(F.array_intersect(_compared("a_text"), _compared("b_text")))
    return pairs.where(F.least("a_size", "b_size") >= needed).where(shared >= needed).select("a", "b")


def _links(banded: DataFrame, texts: DataFrame, scratch: Scratch, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all lines of a band whose exact similarity reaches the threshold.

    All lines of a small band are compared at once. In a larger one, comparing each
    line with two others joins groups of near copies in a few turns. Once the pairs
    across components are no more than the rows, or a turn no longer halves them,
    all of these are compared. Bitmaps rule out most of them within the join.
    """
    small = banded.where(F.col("lines") <= SMALL_BAND).select("band", "line")
    pairs = small.join(small.select("band", F.col("line").alias("b")), "band").where("line < b")
    pairs = pairs.select(F.col("line").alias("a"), "b").distinct()
    links = scratch.keep(_confirmed(pairs, texts, similarity), "links")

    large = banded.where(F.col("lines") > SMALL_BAND).select("band", "line")
    marked = scratch.keep(large.join(_marks(texts, large, scratch), "line").withColumn("component", F.col("line")), "marked")
    few, left, turn = marked.count(), None, 0
    while few:
        pairs = _similar(_with_ends(marked, turn, scratch), similarity)
        links = links.unionByName(scratch.keep(_confirmed(pairs, texts, similarity), "links"))
        before, turn = left, turn + 1
        old = marked
        rest, left = _open_bands(marked, links, scratch)
        marked = scratch.keep(rest, "marked")
        scratch.drop(old)
        if left <= few or (before is not None and 2 * left > before):
            pairs = _similar(_across(marked), similarity)
            return links.unionByName(scratch.keep(_confirmed(pairs, texts, similarity), "links")) if left else links
    return links


def _compared(text: str) -> Column:
    """The 5-character shingles of a text at every position."""
    return F.regexp_extract_all(text, F.lit(_COMPARED), F.lit(1))


def _marks(texts: DataFrame, banded: DataFrame, scratch: Scratch) -> DataFrame:
    """``line``, ``size`` and the bitmap ``bits0`` to ``bits15`` of its set of shingles, for the lines in ``banded``."""
    wanted = scratch.keep(banded.select("line").distinct(), "wanted")
    found = texts.join(hinted(wanted, wanted.count()), "line")
    found = found.select("line", "size", F.transform(_compared("content"), lambda s: F.xxhash64(s)).alias("set"))
    bits = "aggregate(set, 0L, (bits, h) -> bits | if((h & 15) = {}, shiftleft(1L, cast((h >> 4) & 63 as int)), 0L))"
    return scratch.keep(found.select("line", "size", *[F.expr(bits.format(i)).alias(f"bits{i}") for i in range(WORDS)]), "marks")


def _texts(banded: DataFrame, signed: DataFrame, lines: DataFrame, scratch: Scratch) -> DataFrame:
    """``line``, its lower-case ``content`` and the ``size`` of its set of shingles, for the lines in ``banded``."""
    wanted = scratch.keep(banded.select("line").distinct(), "wanted")
    places = signed.select("line", "key", "at").join(hinted(wanted, wanted.count()), "line")
    places = places.groupBy("line").agg(F.min(F.struct("key", "at")).alias("place")).select("line", "place.*")
    places = scratch.keep(places, "places")
    found = lines.join(hinted(places, places.count()), ["key", "at"]).select("line", F.lower("content").alias("content"))
    found = found.dropDuplicates(["line"])
    return scratch.keep(found.withColumn("size", F.size(F.array_distinct(_compared("content")))), "texts")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``dropped`` (line numbers from 0) for documents that lose lines.

    Lines end at ``\\n`` and are compared in lower case. Blank lines always
    stay, and so do all lines of documents without a key. The line kept is the first by key and line number; rows that repeat a
    key are one document.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    lines = docs.select("key", F.posexplode(F.split("text", "\n")).alias("at", "content"))

    bands = [f"band{i}" for i in range(BANDS)]
    filled = lines.where(F.col("content").rlike(r"(?U)\S")).withColumn("content", F.lower("content"))
    signed = _with_bands(_with_shingles(filled.withColumn("line", F.xxhash64("content"))))
    signed = scratch.keep(signed.select("line", "key", "at", *bands), "signed")

    # Equal lines are one from here on.
    classes = signed.groupBy("line").agg(F.count("*").alias("n"), *[F.min(b).alias(b) for b in bands])
    classes = scratch.keep(classes, "classes")
    banded = classes.select("line", F.explode(F.array_distinct(F.array(*bands))).alias("band"))
    # Similar lines usually meet in several bands: of bands with the same lines only one is compared.
    members = F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("members")
    crowded = banded.groupBy("band").agg(F.count("*").alias("lines"), members).where("lines > 1")
    crowded = scratch.keep(crowded.groupBy("lines", "members").agg(F.min("band").alias("band")).select("band", "lines"), "crowded")
    banded = scratch.keep(banded.join(hinted(crowded, crowded.count()), "band"), "banded")
    texts = _texts(banded, signed, lines, scratch)
    found = connected_components(_links(banded, texts, scratch, similarity), scratch).withColumnRenamed("node", "line")
    for step in (texts, banded, crowded):
        scratch.drop(step)

    repeated = classes.select("line", "n").join(found, "line", "left").where("n > 1 or component is not null")
    repeated = scratch.keep(repeated.select("line", F.coalesce("component", "line").alias("component")), "repeated")
    scratch.drop(classes)
    members = signed.select("line", "key", "at").join(hinted(repeated, repeated.count()), "line").drop("line")
    members = scratch.keep(members, "members")
    scratch.drop(signed)
    first = scratch.keep(members.groupBy("component").agg(F.min(F.struct("key", "at")).alias("first")), "first")
    gone = members.join(hinted(first, first.count()), "component").where(F.struct("key", "at") != F.col("first"))
    return gone.groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("dropped")).withColumnRenamed("key", key)


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from the text, and a last column ``dropped_lines``.

    The numbers of the cut lines are null where nothing was cut. A document
    that loses every line stays, with an empty text. If ``docs`` has a column
    of that name, the new one gets underscores appended.
    """
    numbers = free_name(docs, "dropped_lines")
    gone = repeated_lines(docs, similarity, key, text)
    gone = gone.select(F.col(key).alias(free_name(docs, "gone_key")), F.col("dropped").alias(numbers))
    gone = Scratch(docs.sparkSession, "lines").keep(gone, "dropped")
    joined = docs.join(hinted(gone, gone.count()), F.col(key) == gone[gone.columns[0]], "left")
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i))
    cut = F.when(F.col(numbers).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text, cut).select(*docs.columns, numbers)


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with each group of similar lines reduced to its first line."""
    return drop_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
