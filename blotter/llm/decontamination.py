"""Finding benchmark questions in a corpus, also with other numbers and names.

Texts are reduced to templates: numbers, names and units become typed
placeholders, all other words are lower-cased. Windows of five template tokens
are hash-joined between documents and benchmark items. A document that covers
at least 80 % of an item's windows is then aligned with it, and the values
behind the placeholders must be replaced consistently (3 by 7 everywhere), as
in a question whose parameters were changed.

Capitals mark names, so a copy in capitals or in lower case has other
templates. Windows of the plain lower-cased words are joined as well, and an item
is also found if they cover 80 % of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from blotter.llm.scratch import Scratch, free_name, hinted, read_documents
from blotter.sources.tables import table_path

WINDOW = 5
COVERED = 0.8
CONSISTENT = 0.8

NUMBER, UNIT, NAME, START = 1, 2, 3, 4
_NUMBER = re.compile(r"[^\w]*[\d][\d.,:/%°]*[^\w]*")
# Spelled-out and abbreviated units of measure and money.
_UNITS = set(
    "mm cm km kg mg ml lb lbs oz ft mph kmh km/h °c °f % $ € £ usd eur gbp "
    "metre metres meter meters kilometre kilometres kilometer kilometers mile miles inch inches feet yards "
    "gram grams kilogram kilograms pound pounds litre litres liter liters gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degrees".split()
)
_NUMBER_WORDS = set(
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen".split()
)
_EDGES = ".,;:!?()[]\"'“”‘’«»"
_MIX = np.uint64(0x9E3779B97F4A7C15)

REMEMBERED = 300_000  # words a worker knows at a time


class _Words(dict):
    """Numbers the words met so far; the arrays hold what is known of each."""

    def reserve(self, words: int) -> None:
        """Make room for a text of so many words, and forget the others if there is none."""
        size = max(words, REMEMBERED)
        if not hasattr(self, "hashes") or len(self) + words > len(self.hashes):
            self.clear()
            self.hashes, self.kinds = np.empty(2 * size, np.uint64), np.empty(2 * size, np.int8)
            self.capital, self.stop = np.empty(2 * size, bool), np.empty(2 * size, bool)
        elif len(self) > size:
            self.clear()

    def forget(self) -> None:
        """Free the memory, as at the end of a task."""
        self.clear()
        self.__dict__.clear()

    def __missing__(self, word: str) -> int:
        """Hash in lower case, fixed placeholder type, whether capitalized, whether it ends a sentence."""
        core = word.strip(_EDGES)
        low = core.lower()
        i = len(self)
        self.hashes[i] = xxh3_64_intdigest(low.encode())
        self.kinds[i] = NUMBER if _NUMBER.fullmatch(word) or low in _NUMBER_WORDS else UNIT if (low or word) in _UNITS else 0
        self.capital[i], self.stop[i] = core[:1].isupper(), word[-1] in ".!?:"
        self[word] = i
        return i


_words = _Words()


def template(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text and the placeholder type of each word (0: the word itself)."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int8)
    _words.reserve(len(words))
    seen = np.fromiter(map(_words.__getitem__, words), np.int64, len(words))
    kinds = _words.kinds[seen]
    # A capital inside a sentence marks a name. The word a sentence starts with may be
    # one as well, so it is a placeholder of its own.
    inside = np.r_[False, ~_words.stop[seen[:-1]]]
    capital = np.where(inside, np.int8(NAME), np.int8(START))
    return _words.hashes[seen], np.where((kinds == 0) & _words.capital[seen], capital, kinds)


def _hashed(tokens: np.ndarray) -> np.ndarray:
    n = len(tokens) - WINDOW + 1
    total = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        total = (total + tokens[i : i + n]) * _MIX
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _windows(text: str | None, every: bool) -> tuple[np.ndarray, ...]:
    """Place and hash of the template windows and of the plain windows, and which are plain.

    Template windows with more placeholders than words are left out. Without
    placeholders both windows are equal, and the plain one is left out unless
    ``every`` is set.
    """
    hashes, kinds = template(text)
    if len(hashes) < WINDOW:
        return np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, bool)
    slots = np.r_[0, np.cumsum(kinds > 0)]
    slots = slots[WINDOW:] - slots[:-WINDOW]
    typed = np.flatnonzero(slots * 2 < WINDOW)
    plain = np.flatnonzero((slots > 0) | every)
    found = [_hashed(np.where(kinds > 0, kinds.astype(np.uint64), hashes))[typed]]
    if len(plain):
        found.append(_hashed(hashes)[plain])
    return np.r_[typed, plain].astype(np.int32), np.concatenate(found), np.arange(len(typed) + len(plain)) >= len(typed)


_WINDOWS = StructType([StructField("at", IntegerType()), StructField("window", LongType()), StructField("plain", BooleanType())])


def _window_lists(texts: pa.Array, every: bool) -> pa.Array:
    found = [_windows(t.as_py(), every) for t in texts]
    offsets = np.r_[0, np.cumsum([len(f[0]) for f in found])].astype(np.int32)
    empty = _windows(None, every)
    columns = [pa.array(np.concatenate([none, *c])) for none, c in zip(empty, zip(*found) if found else [()] * 3)]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, [f.name for f in _WINDOWS.fields]))


@F.arrow_udf(ArrayType(_WINDOWS))
def _text_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield _window_lists(texts, False)
    _words.forget()


@F.arrow_udf(ArrayType(_WINDOWS))
def _item_windows(texts: pa.Array) -> pa.Array:
    return _window_lists(texts, True)


@F.pandas_udf(DoubleType())
def _consistency(texts: pd.Series, items: pd.Series, offsets: pd.Series) -> pd.Series:
    """Share of the item's placeholders whose value is always replaced by the same one."""
    out = []
    for text, item, offset in zip(texts, items, offsets):
        (words, kinds), (wanted, slots) = template(text), template(item)
        pairs = [
            (int(wanted[i]), int(words[i + offset]))
            for i in np.flatnonzero(slots)
            if 0 <= i + offset < len(words) and kinds[i + offset] == slots[i]
        ]
        first: dict[int, int] = {}
        same = sum(first.setdefault(a, b) == b for a, b in pairs)
        out.append(same / len(pairs) if pairs else 1.0)
    return pd.Series(out)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """``key``, ``item_id``, ``covered`` and ``consistent`` for every benchmark item found in a document.

    Null texts hold nothing, and items of fewer than five words cannot be
    recognized. Repeated documents and items are
    reported once per distinct key.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(item_key).alias("item"), F.col("text").alias("question"))
    questions = items.where("item is not null").select("item", F.inline(_item_windows("question")))
    questions = questions.withColumnRenamed("at", "place")
    questions = questions.dropDuplicates(["item", "plain", "window"])
    questions = scratch.keep(questions, "windows")
    sizes = questions.groupBy("item", "plain").agg(F.count("*").alias("size"))

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = texts.select("key", F.inline(_text_windows("text"))).drop("plain")
    found = found.join(hinted(questions, questions.count()), "window")
    # One row per alignment first, so that a passage repeated in many places stays small.
    aligned = found.groupBy("key", "item", "plain", (F.col("at") - F.col("place")).alias("offset")).agg(
        F.collect_set("place").alias("places")
    )
    matched = (
        aligned.groupBy("key", "item", "plain")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
            F.max_by("offset", F.size("places")).alias("offset"),
        )
        .join(sizes, ["item", "plain"])
        .where(F.col("n") >= COVERED * F.col("size"))
    )
    matched = scratch.keep(matched, "matched")
    checked = (
        texts.join(hinted(matched, matched.count()), "key")
        .join(items, "item")
        .select("key", "item", "plain", (F.col("n") / F.col("size")).alias("covered"), _consistency("text", "question", "offset").alias("consistent"))
        .where(F.col("plain") | (F.col("consistent") >= CONSISTENT))
    )
    return checked.groupBy(F.col("key").alias(key), F.col("item").alias("item_id")).agg(
        F.max("covered").alias("covered"), F.max("consistent").alias("consistent")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    name = free_name(docs, "found_key")
    found = contaminated(docs, benchmark, key, text).select(F.col(key).alias(name)).distinct()
    found = Scratch(docs.sparkSession, "decontamination").keep(found, "found")
    return docs.join(hinted(found, found.count()), F.col(key) == found[name], "left_anti")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def run_benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item it contains."""
    return contaminated(read_documents(spark, tables_dir).select("doc_id", "text"), read_benchmark(spark, tables_dir))
