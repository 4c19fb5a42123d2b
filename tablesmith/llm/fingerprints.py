"""Document fingerprints from closed syncmers, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm import sharding, tables
from tablesmith.llm.ranges import LOWEST, range_of, splitters

#: Units in a k-mer, and in its inner substrings.
K, INNER = 5, 2
#: What stands between two units: spaces, or nothing after a character of a script that sets none between words.
BETWEEN = r"[\x20\x09-\x0D]+|(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}])"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """The closed syncmers of a text: an array of distinct 32-bit hashes, in the order of the text.

    The units are words, or single characters in scripts without spaces, for texts of every length. A k-mer of
    five units is kept if the smallest of its inner two-unit substrings is its first or its last. That depends on
    these five units alone, so an edit elsewhere never changes the choice. An anchor's hash also covers its
    distance from the anchor before it: anchors are the same where text and relative place are the same, however
    far the whole passage has moved. A text of one to four units is one anchor as a whole; an empty text, or NULL,
    has none.
    """
    units = F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN), lambda unit: unit != "")
    last = K - INNER

    def placed(h, starts):
        return F.array_distinct(F.transform(starts, lambda at, i: F.hash(F.slice(h, at + 1, K), at - F.coalesce(F.get(starts, i - 1), at))))

    def chosen(h, pairs):
        def at_an_edge(at):
            least = F.array_min(F.slice(pairs, at + 1, last + 1))
            return (F.size(h) > 0) & ((F.size(h) < K) | (F.get(pairs, at) == least) | (F.get(pairs, at + last) == least))

        return F.filter(F.sequence(F.lit(0), F.greatest(F.size(h) - K, F.lit(0))), at_an_edge)

    def of_hashes(h):
        pairs = F.transform(h, lambda x, i: x.bitwiseXOR(F.shiftleft(F.coalesce(F.get(h, i + 1), F.lit(0)), 1)))
        return _bound(_bound(pairs, lambda g: chosen(h, g)), lambda starts: placed(h, starts))

    return _bound(F.transform(units, lambda unit: F.xxhash64(unit)), of_hashes)


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two texts that both have: 1 for equal fingerprints, two empty ones included, 0 if only one is empty."""
    return F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)), F.lit(1.0))


def as_text(found: Column) -> Column:
    """The fingerprint as text: eight hex digits per anchor, in the order of the document."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def with_next(docs: DataFrame, bytes_per_range: int = 8_000_000) -> DataFrame:
    """Add to each document the text and anchors of the next by descending ``doc_id``; the last gets the first's.

    The documents are cut into ranges by sampled splitters. Each range also gets a copy of
    the row that opens the range below it, so every neighbour is found inside one range.
    NULL ids come last; rows with equal ids are ordered by their text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(*rows.columns, F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("_key"), F.xxhash64("text").alias("_tie"))
    keys = tables.stored(rows.select("_key", "_tie", sharding.text_bytes().alias("size")), "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    bounds = splitters(keys, "_key", "size", min(-(-total // bytes_per_range), 20_000))
    heads = keys.groupBy(range_of(F.col("_key"), bounds).alias("_range")).agg(F.max(F.struct("_key", "_tie")).alias("head"))
    # one row for each range: it opens its own range and closes the one above
    above = F.lead("_range").over(Window.orderBy("_range"))
    lowest = F.min("_range").over(Window.partitionBy())
    openers = heads.select("head._key", "head._tie", F.coalesce(above, lowest).alias("_range"))
    marked = rows.withColumn("_anchors", anchors(F.col("text")))
    copies = rows.join(F.broadcast(openers), ["_key", "_tie"]).dropDuplicates(["_key", "_tie", "_range"])
    copies = copies.withColumn("_anchors", anchors(F.col("text")))
    both = marked.withColumns({"_range": range_of(F.col("_key"), bounds), "_copy": F.lit(0)}).unionByName(copies.withColumn("_copy", F.lit(1)))
    down = Window.partitionBy("_range").orderBy("_copy", F.desc("_key"), F.desc("_tie"))
    return (
        both.withColumns({"next_text": F.lead("text").over(down), "next_anchors": F.lead("_anchors").over(down)})
        .where("_copy = 0")
        .select("doc_id", "text", F.col("_anchors").alias("anchors"), "next_text", "next_anchors")
    )


def document_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, whose second half is taken from the next document."""
    pairs = with_next(tables.read(spark, folder, "documents"))
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("next_text"), F.lit(1), half))
    changed = pairs.withColumn("edited", edited).withColumn("edited_anchors", anchors(F.col("edited")))
    return changed.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"),
        as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
