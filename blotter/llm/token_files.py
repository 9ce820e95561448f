"""Token ids in compact binary files with random access to single documents.

Layout of a token folder:

* ``dictionary``: a zstandard dictionary trained on serialized id arrays;
* ``data/part-*.tok``: a 48-byte header (format mark, id width, SHA-256 of the
  dictionary), then one zstandard frame per document;
* ``index``: a parquet table with, per document, its file, byte offset and
  length, number of tokens and the number of tokens before it.

Short documents compress well because all frames share the dictionary, and one
document can be read without touching any other. Each writing task makes a file
of its own name; only files that the committed index names count, so a task
that is lost and run again leaves the result unchanged.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.bpe import default_tokenizer, id_lists
from blotter.llm.scratch import Scratch, read_documents
from blotter.llm.words import WordIds, parted

MARK = b"TOKZ"
HEADER = 48
END_ID = 2

# The dictionary is trained on this many short documents, chosen by hash.
SAMPLE_DOCS = 500
SAMPLE_BYTES = 8_000
DICTIONARY_BYTES = 64_000


@lru_cache(maxsize=2)
def _word_ids(tokenizer: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    library.no_truncation()
    library.no_padding()

    # Byte-level tokens have one character per byte; added ones are spelled out.
    size_of = np.zeros(library.get_vocab_size(), np.int64)
    for token, i in library.get_vocab(with_added_tokens=False).items():
        size_of[i] = len(token)
    for i, token in library.get_added_tokens_decoder().items():
        size_of[i] = len(token.content.encode())

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_group(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library's result objects are costly, so words go as running text
        # where a space parts them, and the sizes of the tokens tell them apart.
        apart = (i for i, (a, b) in enumerate(pairwise(words), 1) if not parted(a, b))
        texts = ["".join(words[i:j]) for i, j in pairwise([0, *apart, len(words)])]
        ids = np.array(list(chain.from_iterable(ids_of(texts))), np.int32)
        ends = np.r_[0, np.cumsum(size_of[ids])]
        word_ends = np.cumsum([len(w.encode()) for w in words])
        last = np.searchsorted(ends, word_ends)
        if ends[-1] == word_ends[-1] and (ends[last] == word_ends).all():
            return ids, np.diff(last, prepend=0)
        single = ids_of(words)
        return np.array(list(chain.from_iterable(single)), np.int32), np.array([len(x) for x in single], np.int64)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [encode_group(words[i : i + 4096]) for i in range(0, len(words), 4096)]
        return np.concatenate([g[0] for g in groups]), np.concatenate([g[1] for g in groups])

    return WordIds(encode)


def _documents(texts: list[str], tokenizer: str, end_id: int, dtype: str) -> Iterator[np.ndarray]:
    """Ids of each text with the end mark, in the files' number format."""
    ids, lengths = _word_ids(tokenizer).encode(texts)
    for part in np.split(ids, np.cumsum(lengths)[:-1]) if len(texts) else ():
        yield np.append(part, end_id).astype(dtype)


def _train_dictionary(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, dtype: str) -> bytes:
    """A dictionary from a bounded sample; empty if there are too few documents to train one."""
    # A share of all documents about ten times the sample, whatever their number.
    share = F.lit(int(min(1.0, 10 * SAMPLE_DOCS / max(1, docs.count())) * 1_000_000))
    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .where(F.pmod(F.xxhash64(F.col("key")), F.lit(1_000_000)) < share)
        .where(F.octet_length("text").between(1, SAMPLE_BYTES))
        .orderBy(F.xxhash64("key", "text"))
        .limit(SAMPLE_DOCS)
        .select("text")
        .collect()
    )
    samples = [x.tobytes() for x in _documents([r[0] for r in rows], tokenizer, end_id, dtype)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text and write a token folder at ``path``, in ascending key order.

    ``path`` must be new and on a filesystem all executors share. A null or
    empty text holds just the end mark; null keys come first; rows of equal key
    are all kept, in the order of their content. An empty table gives an index
    without rows.
    """
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    dtype = "<u2" if size <= 1 << 16 else "<u4"
    trained = _train_dictionary(docs, key, text, tokenizer, end_id, dtype)
    filesystem, root = FileSystem.from_uri(path)
    filesystem.create_dir(f"{root}/data", recursive=True)
    with filesystem.open_output_stream(f"{root}/dictionary") as out:
        out.write(trained)
    header = (MARK + dtype.encode().ljust(12) + sha256(trained).digest()).ljust(HEADER, b"\0")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(path)
        number, name, out = TaskContext.get().partitionId(), f"part-{uuid.uuid4().hex}.tok", None
        compress = zstandard.ZstdCompressor(dict_data=_dictionary(trained)).compress
        offset, before = HEADER, 0
        for batch in batches:
            frames, counts = [], []
            for i in range(0, batch.num_rows, 256):
                texts = [t or "" for t in batch["text"].slice(i, 256).to_pylist()]
                for ids in _documents(texts, tokenizer, end_id, dtype):
                    frames.append(compress(ids.tobytes()))
                    counts.append(len(ids))
            if not frames:
                continue
            if out is None:
                out = filesystem.open_output_stream(f"{root}/data/{name}")
                out.write(header)
            out.write(b"".join(frames))
            sizes, counts = np.array([len(f) for f in frames]), np.array(counts)
            columns = {
                "key": batch["key"],
                "part": np.full(len(frames), number),
                "file": [name] * len(frames),
                "offset": offset + np.cumsum(sizes) - sizes,
                "n_bytes": sizes,
                "n_tokens": counts,
                "start_in_part": before + np.cumsum(counts) - counts,
            }
            offset, before = offset + int(sizes.sum()), before + int(counts.sum())
            yield pa.RecordBatch.from_pydict(columns)
        _word_ids(tokenizer).forget()
        if out is not None:
            out.close()

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = ordered.withColumn("tie", F.xxhash64("text")).repartitionByRange("key", "tie")
    key_type = docs.select(F.col(key)).schema[0].dataType.simpleString()
    (
        ordered.sortWithinPartitions("key", "tie")
        .select("key", "text")
        .mapInArrow(
            write_part,
            f"key {key_type}, part long, file string, offset long, n_bytes long, n_tokens long, start_in_part long",
        )
        .write.parquet(f"{path}/index")
    )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of a token folder, with ``start``: the tokens of all documents before."""
    index = spark.read.parquet(f"{path}/index")
    # One row per file.
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        index.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    )
    return index.join(F.broadcast(parts), "part").select(
        "key", "file", "offset", "n_bytes", "n_tokens", (F.col("before") + F.col("start_in_part")).alias("start")
    )


class TokenReader:
    """Reads single documents of a token folder by their place in the index."""

    def __init__(self, path: str):
        self._filesystem, self._root = FileSystem.from_uri(path)
        with self._filesystem.open_input_stream(f"{self._root}/dictionary") as f:
            trained = f.read()
        self._hash = sha256(trained).digest()
        self._decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(trained)).decompress
        self._file, self._name, self._dtype = None, None, None

    def read(self, file: str, offset: int, n_bytes: int) -> np.ndarray:
        if file != self._name:
            self._file = self._filesystem.open_input_file(f"{self._root}/data/{file}")
            header = self._file.read(HEADER)
            if header[:4] != MARK or header[16:HEADER] != self._hash:
                raise ValueError(f"{file}: not a token file of this folder's dictionary")
            self._name, self._dtype = file, header[4:16].decode().strip()
        self._file.seek(offset)
        return np.frombuffer(self._decompress(self._file.read(n_bytes)), self._dtype).astype(np.int32)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``key``, ``start``, ``token_ids`` with the end mark, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit numbers,
    whatever width the files store.
    """

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenReader(path)
        for batch in batches:
            # A few hundred documents at a time bound the memory.
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                places = zip(*(rows[c].to_pylist() for c in ("file", "offset", "n_bytes")))
                ids = [reader.read(*place) for place in places]
                lists = id_lists(np.concatenate(ids), np.array([len(x) for x in ids]))
                checks = pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows["key"], rows["start"], lists, checks], ["key", "start", "token_ids", "ids_crc32"]
                )

    index = token_index(spark, path)
    files = index.select("file").distinct().count()
    key_type = index.schema["key"].dataType.simpleString()
    # As many readers as files, each going through its files from front to back.
    return (
        index.repartition(max(1, files), "file")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_rows, f"key {key_type}, start long, token_ids array<int>, ids_crc32 long")
    )


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in the checkpoint folder and read them back."""
    path = Scratch(spark, "token-files").path("tokens")
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    write_token_files(docs, path, tokenizer or default_tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"),
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_crc32",
    )
