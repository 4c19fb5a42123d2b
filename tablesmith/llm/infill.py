"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut into prefix, middle and suffix, and the middle is moved to the end behind marks, so that a model learns to
fill it in. The text travels as pieces of bounded length with their place in the output: sorted by it, they are the output,
and no task ever holds a whole long text to write or check it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import tables

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Code points in a piece, and bytes in a batch of pieces.
PIECE, BATCH = 1 << 16, 4 << 20
ROW = "_key long, _row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
_ROW_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]


def layout(doc_id: int | None, text: str, seed: int, changed: int, suffix_first: int) -> tuple[str, int, int]:
    """Form of a document's output (plain, psm or spm) and where its middle begins and ends.

    The choice hangs on the id, the length and the seed alone. A text that is empty or contains a mark stays plain.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, kept, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
    if not text or kept % 100 >= changed or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", 0, 0
    begin, end = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    return "spm" if order % 100 < suffix_first else "psm", begin, end


def cut(text: str, form: str, begin: int, end: int) -> Iterator[str]:
    """The pieces of the output in order; each section opens with its mark."""
    prefix, suffix, middle = (PREFIX, 0, begin), (SUFFIX, end, len(text)), (MIDDLE, begin, end)
    sections = {"plain": [("", 0, len(text))], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[form]
    for mark, start, stop in sections:
        for at in range(start, max(stop, start + 1), PIECE):
            yield (mark if at == start else "") + text[at : min(at + PIECE, stop)]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size; the last column holds the text."""
    held, size = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    for row in rows:
        held.append(row)
        size += 100 + len(row[-1] or "")
        if size >= BATCH:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def rearranged(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20) -> DataFrame:
    """The fill-in-the-middle form of each row of ``docs`` (``doc_id`` long, ``text``) as pieces in output order.

    ``changed`` percent of the texts are cut, and ``suffix_first`` percent of these begin with the suffix. All pieces of a
    row stand together in one partition, by ascending ``position``; their ``text`` joined is the output. ``n`` is the length in
    code points; ``prefix_chars`` and ``middle_chars`` are NULL where the text stays plain. A NULL text counts as empty and
    has one empty piece, a NULL id as an id without digits; repeated rows are kept apart by ``_row``, and other columns
    are left out. An empty table gives no pieces.
    """
    names = [x.split()[0] for x in ROW.split(", ")] + ["position", "text"]

    def pieces(batches):
        for key, row, doc_id, text in _rows(batches):
            form, begin, end = layout(doc_id, text, seed, changed, suffix_first)
            lengths = (None, None) if form == "plain" else (begin, end - begin)
            for position, piece in enumerate(cut(text, form, begin, end)):
                yield key, row, doc_id, len(text), form, *lengths, position, piece

    def run(batches):
        return _batches(pieces(batches), names, [*_ROW_TYPES, pa.int32(), pa.string()])

    text = F.coalesce(F.col("text"), F.lit(""))
    # the partition of a document follows from its content, so a repeated task sends it whole to the same place
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_key"), F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long"), text.alias("text"))
    cut_up = keyed.mapInArrow(run, f"{ROW}, position int, text string")
    return cut_up.repartition("_key").sortWithinPartitions("_key", "_row", "position")


def texts(pieces: DataFrame) -> DataFrame:
    """The outputs of :func:`rearranged` as one string for each row: ``doc_id``, ``form``, ``text``."""

    def joined(batches):
        for _, group in groupby(_rows(batches), lambda r: r[:2]):
            rows = list(group)
            yield rows[0][2], rows[0][4], "".join(r[-1] for r in rows)

    def run(batches):
        return _batches(joined(batches), ["doc_id", "form", "text"], [pa.int64(), pa.string(), pa.string()])

    return pieces.mapInArrow(run, "doc_id long, form string, text string")


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each output of :func:`rearranged`, and of the text restored from it.

    The output is read piece by piece into a running digest. Its marks say which section a piece belongs to; sorted again
    by section, within the same partitions, the pieces give the text back, and a second running digest reads that.
    """
    names = [x.split()[0] for x in ROW.split(", ")]
    sections = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}

    def parted(batches):
        for _, group in groupby(_rows(batches), lambda r: r[:2]):
            digest, section = hashlib.sha256(), 0
            for *row, position, data in group:
                digest.update(data)
                if row[4] != "plain" and data[:3] in sections:
                    section, data = sections[data[:3]], data[3:]
                yield *row, section, position, None, data
            yield *row, len(sections), 0, digest.hexdigest(), None

    def restored(batches):
        for _, group in groupby(_rows(batches), lambda r: r[:2]):
            digest = hashlib.sha256()
            for *row, _, _, output, data in group:
                digest.update(data or b"")
            yield *row, output, digest.hexdigest()

    def read(batches):
        return _batches(parted(batches), [*names, "section", "position", "output_sha256", "data"], [*_ROW_TYPES, pa.int32(), pa.int32(), pa.string(), pa.binary()])

    def restore(batches):
        return _batches(restored(batches), [*names, "output_sha256", "restored_sha256"], [*_ROW_TYPES, pa.string(), pa.string()])

    data = pieces.select(*names, "position", F.col("text").cast("binary").alias("data"))
    by_section = data.mapInArrow(read, f"{ROW}, section int, position int, output_sha256 string, data binary")
    in_order = by_section.sortWithinPartitions("_key", "_row", "section", "position")
    return in_order.mapInArrow(restore, f"{ROW}, output_sha256 string, restored_sha256 string").drop("_key", "_row")


def document_infill_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in fill-in-the-middle form: how each was cut, and the digests of its output and of the text restored from it."""
    return digests(rearranged(tables.read(spark, folder, "documents")))
