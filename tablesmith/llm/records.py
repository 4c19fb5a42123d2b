"""Token sequences as length-delimited binary records with checksums and an offset index.

A file is a run of records. A record is the payload's length (8 bytes), the masked checksum of those bytes (4), the payload, and the
masked checksum of the payload (4), all little-endian. The payload is the document id (8 bytes), a byte
that is 1 if it is missing, a byte for the width of a token id (2 or 4), and the ids. The index, a Parquet table beside the files, gives
the place of every record, so that a training job can read records in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm import arrays, tables

END = 0
#: Words whose ids a Python worker keeps.
MOST_WORDS = 2_000_000
INDEX = "file_number int, file string, doc_id long, byte_offset long, byte_length long, first_token long, n_tokens long"
_HEAD, _ID = struct.Struct("<QI"), struct.Struct("<qBB")
#: First bytes after a space that surely begin no white space, in UTF-8.
_BEGINS = np.zeros(256, bool)
_BEGINS[0x21:0x7F] = _BEGINS[0xC3:0xE1] = _BEGINS[0xE4:0xF5] = True


def masked(data: bytes) -> int:
    """The CRC-32 of ``data``, rotated and shifted so that checksums of data with checksums in it stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def record(doc_id: int | None, ids: np.ndarray) -> bytes:
    payload = _ID.pack(doc_id or 0, doc_id is None, ids.itemsize) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def parsed(data: bytes) -> tuple[int | None, np.ndarray]:
    """The document id and token ids (as 32-bit) of a record; ValueError if a checksum doesn't fit."""
    length, crc = _HEAD.unpack_from(data)
    payload = data[_HEAD.size : -4]
    if crc != masked(data[:8]) or length != len(payload) or struct.unpack("<I", data[-4:])[0] != masked(payload):
        raise ValueError("damaged record")
    doc_id, missing, width = _ID.unpack_from(payload)
    return None if missing else doc_id, np.frombuffer(payload, f"<u{width}", offset=_ID.size).astype("<u4")


class Words:
    """A tokenizer and the ids of the words it has met, kept for later batches. Past :data:`MOST_WORDS` it starts anew."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.json = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def find(self, hashes: np.ndarray, texts: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Begin in ``ids`` and number of the ids of words known by ascending ``hashes``; ``texts`` gives those at some places."""
        if len(self.hashes) > MOST_WORDS:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        inside = at < len(self.hashes)
        inside[inside] = self.hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~inside)
        if len(new):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts(new), add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), self.dtype, int(lengths.sum()))])
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            at = np.searchsorted(self.hashes, hashes)
        return self.begins[at], self.lengths[at]


_words: Words | None = None


def words_of(tokenizer_json: str) -> Words:
    """The words of this process for a tokenizer; a Python worker keeps them from task to task."""
    global _words
    if _words is None or _words.json != tokenizer_json:
        _words = Words(tokenizer_json)
    return _words


def encoded(column: pa.Array, words: Words) -> Iterator[np.ndarray]:
    """Token ids of each text, with :data:`END` behind.

    A byte-level tokenizer never joins bytes across the space before a word, so each distinct word is encoded once and its
    ids are put wherever it stands.
    """
    for part in arrays.texts(column):
        size = len(part.data)
        cut = np.zeros(size + 1, bool)
        cut[part.offsets] = True
        if size > 1:
            cut[:-2] |= (part.data[:-1] == 32) & _BEGINS[part.data[1:]]
        start = np.flatnonzero(cut[:-1])
        ends = np.append(start, size)
        distinct, first, at = np.unique(arrays.runs(part.data, start, ends[1:]), return_index=True, return_inverse=True)
        data = part.data.tobytes()

        def texts(new: np.ndarray) -> list[str]:
            return [data[a:b].decode() for a, b in zip(ends[first[new]].tolist(), ends[first[new] + 1].tolist())]

        begins, lengths = words.find(distinct, texts)
        many = lengths[at]
        before = np.concatenate([[0], np.cumsum(many)])
        ids = words.ids[np.repeat(begins[at] - before[:-1], many) + np.arange(before[-1])]
        bounds = before[np.searchsorted(start, part.offsets)]
        for a, b in zip(bounds, bounds[1:]):
            yield np.append(ids[a:b], words.dtype(END))


def _writer(tokenizer_json: str, folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(tokenizer_json)
        task = TaskContext.get()
        # each attempt has a file of its own; the index names those of the attempts that counted
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.records"
        store, path = fs.FileSystem.from_uri(folder)
        out, place, tokens = None, 0, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}")
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded(batch.column("text"), words)):
                data = record(doc_id, ids)
                out.write(data)
                rows.append((task.partitionId(), name, doc_id, place, len(data), tokens, len(ids)))
                place, tokens = place + len(data), tokens + len(ids)
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int32(), pa.string(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in INDEX.split(", ")])
        if out:
            out.close()

    return run


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode the whole texts of ``docs`` (``doc_id`` long, ``text``) into record files and an index in ``folder``.

    The records stand in ascending order of the columns ``order`` within and across the files, NULLs first. An
    empty or NULL text is the end token alone; repeated rows are written as often as they come. ``folder`` is
    new, and every executor can reach it. An empty table gives an empty index and no file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    store, path = fs.FileSystem.from_uri(_uri(folder))
    store.create_dir(f"{path}/data")
    places = [F.col(c).alias(f"_{i}") for i, c in enumerate(order)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *places)
    keys = [f"_{i}" for i in range(len(order))]
    ordered = rows.repartitionByRange(*keys, F.crc32(F.col("text").cast("binary"))).sortWithinPartitions(*keys)
    ordered.select("doc_id", "text").mapInArrow(_writer(tokenizer, _uri(f"{folder}/data")), INDEX).write.parquet(f"{folder}/index")


def _uri(folder: str) -> str:
    """``file:/x`` as Hadoop writes it is ``file:///x`` elsewhere."""
    return f"file://{folder[5:]}" if folder.startswith("file:/") and not folder.startswith("file://") else folder


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with ``start``: the number of tokens in all documents before."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "file_number").withColumn("start", F.col("before") + F.col("first_token")).drop("before")


def _reader(folder: str, view: Callable, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            ids, views, lengths = [], [], []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "byte_offset", "byte_length"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                source.seek(offset)
                doc_id, tokens = parsed(source.read(length))
                ids.append(doc_id)
                lengths.append(len(tokens))
                views.append(view(tokens))
            columns = [pa.array(ids, pa.int64()), batch.column("start"), pa.array(lengths, pa.int64()), pa.array(views, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "tokens"])

    return run


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``, the ids."""
    return read_index(spark, folder).mapInArrow(_reader(_uri(f"{folder}/data"), lambda x: x.astype(np.int64), pa.list_(pa.int64())), "doc_id long, start long, n_tokens long, tokens array<long>")


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`read_tokens`, with ``ids_crc32`` of the ids as 32-bit little-endian integers in their place."""
    read = _reader(_uri(f"{folder}/data"), lambda x: zlib.crc32(x.tobytes()), pa.int64())
    found = read_index(spark, folder).mapInArrow(read, "doc_id long, start long, n_tokens long, tokens long")
    return found.withColumnRenamed("tokens", "ids_crc32")


def vocabulary_file() -> str:
    """The vocabulary ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, and report on each as read back from the files."""
    out = tables.new_folder(spark, "tokens")
    write_tokens(tables.read(spark, folder, "documents"), vocabulary_file(), out)
    return read_checksums(spark, out)
