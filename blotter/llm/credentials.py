"""Finding passwords, keys and tokens in texts.

Three patterns find the secrets that give themselves away: values assigned to a name
like ``password``, access keys, and long hexadecimal numbers. Their values are labelled
examples, from which an automaton of each kind's formats is inferred. It then scores all
other strings that could be credentials; those that are far more likely as a credential
than as ordinary text are reported as well, for example a key in the middle of a log line.

Texts are read once. What the patterns find and the strings that remain are stored, and
everything after works on them.
"""

from __future__ import annotations

import pickle
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.format_automata import CLASSES, Automaton, Background, add_counts, automaton, count_states, infer
from blotter.llm.scratch import Scratch, read_documents

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

# Strings that could be credentials: long, with letters and digits, not ending in punctuation.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{15,}[A-Za-z0-9=]")
_MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")

# About this many different values of a kind make one part, and so many parts are added up at a time.
EXAMPLES = 5_000
PARTS = 16
# How much more likely a string must be as a credential, per character (natural logarithm).
MARGIN = 0.25

_SPAN = [("kind", T.StringType()), ("start", T.IntegerType()), ("end", T.IntegerType())]
SPANS = T.ArrayType(T.StructType([T.StructField(*f) for f in _SPAN]))
_STRINGS = T.ArrayType(T.StructType([T.StructField(*f) for f in [*_SPAN, ("value", T.StringType())]]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def looks_random(value: str) -> bool:
    return len(value) >= 16 and bool(_MIXED.search(value))


def find_strings(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of what the patterns find, and of the candidates between (kind null)."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEXADECIMAL.finditer(text)]
    found.sort(key=lambda f: (f[1], KINDS.index(f[0])))
    others, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(found) and found[at][2] <= m.start():
            at += 1
        taken = any(f[1] < m.end() and f[2] > m.start() for f in found[at : at + len(KINDS)])
        if not taken and looks_random(m[0]):
            others.append((None, *m.span(), m[0]))
    return found + others


@F.arrow_udf(_STRINGS)
def _strings(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "value")
    return pa.array([[dict(zip(names, f)) for f in find_strings(t.as_py() or "")] for t in texts], _ARROW)


class Formats:
    """Automata of known credentials' formats, by kind, and what ordinary strings look like."""

    def __init__(self, examples: dict[str, list[str]], others: list[str]):
        self.automata: dict[str, Automaton] = {kind: infer(values) for kind, values in examples.items() if values}
        self.background = Background(others)

    def kind_of(self, value: str) -> str | None:
        """The kind that a string most probably belongs to, or None for an ordinary string."""
        scores = {kind: a.score(value) for kind, a in self.automata.items()}
        best = max(scores, key=scores.get, default=None)
        if best is None or scores[best] - self.background.score(value) < MARGIN * len(value):
            return None
        return best


def _counted(values: pd.DataFrame) -> pd.DataFrame:
    """The states of one part of a kind's values."""
    states = pickle.dumps(count_states(sorted(values["value"])))
    return pd.DataFrame({"kind": values["kind"][:1], "part": values["part"][:1], "parts": values["parts"][:1], "states": [states]})


def _added(counted: pd.DataFrame) -> pd.DataFrame:
    """Several parts of a kind as one."""
    first, *others = (pickle.loads(s) for s in counted.sort_values("part")["states"])
    for other in others:
        add_counts(first, other)
    one = counted[:1]
    return pd.DataFrame(
        {"kind": one["kind"], "part": one["part"] // PARTS, "parts": -(-one["parts"] // PARTS), "states": [pickle.dumps(first)]}
    )


def learn_formats(labelled: DataFrame, others: DataFrame) -> Formats:
    """Formats from all different credentials (kind, value) and from all different ordinary strings (value)."""
    different = labelled.select("kind", "value").distinct()
    sizes = different.groupBy("kind").agg(F.ceil(F.count("*") / EXAMPLES).alias("parts"))
    most = sizes.agg(F.max("parts")).first()[0] or 0
    part = F.pmod(F.xxhash64("value"), "parts").alias("part")
    values = different.join(F.broadcast(sizes), "kind").select("kind", "value", "parts", part)  # a handful of kinds
    schema = "kind string, part long, parts long, states binary"
    counted = values.groupBy("kind", "part").applyInPandas(_counted, schema)
    while most > 1:
        counted = counted.groupBy("kind", F.floor(F.col("part") / PARTS)).applyInPandas(_added, schema)
        most = -(-most // PARTS)
    formats = Formats({}, [])
    formats.automata = {r.kind: automaton(pickle.loads(r.states)) for r in counted.orderBy("kind").collect()}

    value = F.col("value")
    sums = [F.sum(F.length(value) - F.length(F.translate(value, members, ""))).alias(c) for c, members in CLASSES.items()]
    symbols = others.select("value").distinct().agg(*sums).first()
    formats.background = Background([], {c: n or 0 for c, n in zip(CLASSES, symbols)})
    return formats


def _judged(strings: Column, formats: Formats) -> Column:
    """Spans of the found secrets and of the candidates that have a credential's format."""

    @F.arrow_udf(SPANS)
    def judge(lists: pa.Array) -> pa.Array:
        out = []
        for found in lists.to_pylist():
            spans = []
            for f in found:
                kind = f["kind"] or formats.kind_of(f["value"])
                if kind:
                    name = kind if f["kind"] else f"{kind}_format"
                    spans.append({"kind": name, "start": f["start"], "end": f["end"]})
            out.append(sorted(spans, key=lambda s: s["start"]))  # stable: kinds at one place stay in order
        return pa.array(out, pa.list_(pa.struct(list(_ARROW.value_type)[:3])))

    return judge(strings)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``spans``, the secrets in its whole text in order.

    A span has its kind and its start and end in characters (end excluded): assign,
    access or hex for what a pattern found, and the same with ``_format`` for
    strings that only have the format of such a secret. A null or empty text has
    none, repeated documents have equal ones, and other columns are ignored. If
    no pattern finds anything, there is nothing to learn formats from.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    found = scratch.keep(docs.select(F.col(key).alias(key), _strings(F.col(text)).alias("strings")), "strings")
    listed = found.where(F.size("strings") > 0).select(F.explode("strings").alias("s")).select("s.kind", "s.value")
    value = F.col("value")
    random = (F.length(value) >= 16) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    formats = learn_formats(listed.where(F.col("kind").isNotNull() & random), listed.where(F.col("kind").isNull()))
    return found.select(key, _judged(F.col("strings"), formats).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: how many of each kind, and where."""
    found = scan_secrets(read_documents(spark, tables_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    plain = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(plain), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )
