"""Near-duplicate documents by HyperMinHash sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import arrays, tables
from tablesmith.llm.graph import components
from tablesmith.llm.ranges import LOWEST

#: Registers of a sketch, how many make a band, and the mantissa bits kept of each minimum.
#: Two sets of similarity 0.8 share none of the 32 bands once in 300,000 pairs, at 0.85 once in 140 million.
REGISTERS, BAND, MANTISSA = 160, 5, 3
#: How far an estimate may lie under the similarity asked for, about five standard deviations.
SLACK = 0.15
#: A set so near to another has no link that the other's neighbourhood lacks.
SURE = 0.95
#: Most members of a group compared in one task, against as many others, and most shingles they have in all.
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000

SKETCH = "id long, n_shingles long, key long, bands array<long>, sketch binary"
#: For each register the order in which it borrows from others while it is empty.
_BORROW = np.argsort(np.random.default_rng(0).random((REGISTERS, REGISTERS)), axis=1).astype(np.uint8)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a nonempty set of 64-bit hashes: leading zeros (5 bits) and mantissa of the least value.

    Each hash falls into one register. A register left empty, as in a small set, borrows from the first
    filled one in an order of its own, which keeps the chance that two registers agree at the similarity of the sets.
    """
    least = np.full(REGISTERS, 2**32, np.uint64)
    hashed = arrays.mix(shingles)
    np.minimum.at(least, (hashed & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS), hashed >> np.uint64(32))
    filled, empty = np.flatnonzero(least < 2**32), np.flatnonzero(least == 2**32)
    if len(empty):
        least[empty] = least[filled[_BORROW[np.ix_(empty, filled)].argmin(axis=1)]]
    fraction, exponent = np.frexp(least.astype(np.float64))
    mantissa = np.where(least > 0, (2 * fraction - 1) * 2**MANTISSA, 0)
    return (np.minimum(32 - exponent, 31).astype(np.uint8) << MANTISSA) | mantissa.astype(np.uint8)


def band_keys(registers: np.ndarray) -> np.ndarray:
    bands = registers.reshape(-1, BAND).astype(np.uint64) @ (np.uint64(256) ** np.arange(BAND, dtype=np.uint64))
    return arrays.mix(arrays.mix(bands) + np.arange(len(bands), dtype=np.uint64))


def levels(sizes: np.ndarray) -> np.ndarray:
    """For sets of these sizes, the chance of each number of leading zeros in a register."""
    zeros, per_register = np.arange(32)[None, :], np.maximum(sizes[:, None] / REGISTERS, 1)
    return (1 - 0.5 ** (zeros + 1)) ** per_register - (1 - 0.5**zeros) ** per_register


def estimate(a: np.ndarray, b: np.ndarray, levels_a: np.ndarray, levels_b: np.ndarray) -> np.ndarray:
    """Similarity of pairs of sketches (rows), less the share of registers that agree by chance."""
    chance = (levels_a * levels_b).sum(axis=-1) / 2**MANTISSA
    return np.clip(((a == b).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def _sketches(width: int, least_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.texts(batch.column("text")):
                found = arrays.words(part)
                out = []
                for i in range(len(part.offsets) - 1):
                    own = arrays.shingles(found.hash[found.first[i] : found.first[i + 1]], width)
                    registers = sketch(own) if len(own) >= least_size else np.zeros(0, np.uint8)
                    out.append((len(own), set_key(own), band_keys(registers).view(np.int64), registers.tobytes()))
                sizes, own_keys, keys, registers = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(part.row, len(out)),
                        pa.array(sizes, pa.int64()),
                        pa.array(own_keys, pa.int64()),
                        pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys)),
                        pa.array(registers, pa.binary()),
                    ],
                    names=["id", "n_shingles", "key", "bands", "sketch"],
                )

    return run


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have the same, and different ones differ but for one in 10**19 pairs."""
    return int(arrays.mix(shingles ^ np.uint64(1)).sum(dtype=np.uint64).view(np.int64))


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (_registers(batch.column(c)) for c in ("sketch", "pivot_sketch"))
        sizes = [levels(batch.column(c).to_numpy()) for c in ("n_shingles", "pivot_shingles")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("pivot"), pa.array(estimate(a, b, *sizes))], names=["key", "pivot", "similarity"])


def neighbours(sketches: np.ndarray, chances: np.ndarray, near: float) -> Iterator[tuple[int, np.ndarray]]:
    """Walk from each sketch to those not reached yet that are ``near`` it: a spanning forest of the near pairs."""
    left, waiting = np.arange(len(sketches)), []
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        at = waiting.pop()
        close = estimate(sketches[left], sketches[at], chances[left], chances[at]) >= near
        if close.any():
            yield at, left[close]
            waiting += left[close].tolist()
            left = left[~close]


def _near_members(near: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("band").combine_chunks()
        keys, bands = table["key"].to_numpy(), table["band"].to_numpy()
        sketches, chances = _registers(table["sketch"]), levels(table["n_shingles"].to_numpy())
        cuts = np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1], [True]]))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, high in zip(cuts, cuts[1:]):
            for at, found in neighbours(sketches[low:high], chances[low:high], near):
                a.append(keys[low + found])
                b.append(np.full(len(found), keys[low + at]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def _dealt(rows: DataFrame, group: str, packs: int) -> DataFrame:
    """``rows`` (with ``blocks``) in tasks ``pack``, ``low``, ``high`` that bring any two of a group together."""
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    cut = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pack = F.pmod(F.xxhash64(group), F.lit(packs))
    return cut.withColumns({"pack": pack, "low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("block", "other", "blocks")


def _candidate_groups(sets: DataFrame, near: float) -> DataFrame:
    """Groups (``id``, ``component``) of keys of sets that may be linked, from sets that share a band.

    The members of a large bucket are held against its smallest key first. Those that are surely
    near it are settled, as in a group of copies nearly all are; only the rest are held against each other.
    """
    members = sets.select("key", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("key").alias("pivot"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("all")).where("n > 1")
    # near copies meet in many bands; buckets with the same members are searched once
    buckets = buckets.groupBy("pivot", "n", "all").agg(F.min("band").alias("band")).drop("all")
    shared = tables.stored(members.join(buckets, "band"), "buckets")
    known = sets.select("key", "n_shingles", "sketch")
    large = shared.where(f"n > {BLOCK} and key > pivot")
    pairs = large.select("key", "pivot").distinct().join(known, "key").join(known.toDF("pivot", "pivot_shingles", "pivot_sketch"), "pivot")
    judged = tables.stored(pairs.mapInArrow(_similarities, "key long, pivot long, similarity double"), "judged")
    rest = tables.stored(large.join(judged.where(f"similarity >= {SURE}"), ["key", "pivot"], "left_anti").select("key", "band"), "unsettled")
    blocks = rest.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    left = shared.where(f"n <= {BLOCK}").select("key", "band", F.lit(1).cast("long").alias("blocks")).union(rest.join(blocks, "band").select("key", "band", "blocks"))
    tasks = _dealt(left, "band", 1 + shared.count() // (20 * BLOCK)).join(known, "key")
    found = tasks.groupBy("pack", "low", "high").applyInArrow(_near_members(near), "a long, b long")
    return components(found.union(judged.where(F.col("similarity") >= near).select("key", "pivot")))


def linked_members(sets: list[np.ndarray], part: int, whole: int) -> np.ndarray:
    """For each set the first that is reachable over links with ``whole * common >= part * union``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(64, 8_000_000 // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        block = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = whole * common >= part * (sizes[:, None] + sizes[None, :] - common)
    first = np.arange(len(sets))
    while True:
        now = np.minimum(first, np.where(linked, first[None, :], len(sets)).min(axis=1))
        now = now[now]
        if (now == first).all():
            return first
        first = now


def _sets(table: pa.Table, width: int) -> tuple[pa.Table, list[np.ndarray]]:
    """The rows of ``table`` by component and key, and their sets; a row whose text is not that of its key is left out."""
    table = table.sort_by([("component", "ascending"), ("key", "ascending")])
    sets: list[np.ndarray] = []
    for chunk in table["text"].chunks:
        for piece in arrays.texts(chunk):
            found = arrays.words(piece)
            sets += [arrays.shingles(found.hash[a:b], width) for a, b in zip(found.first, found.first[1:])]
    own = np.array([set_key(s) for s in sets], np.int64) == table["key"].to_numpy()
    return table.drop_columns("text").filter(pa.array(own)), [s for s, o in zip(sets, own) if o]


def _groups(table: pa.Table) -> Iterator[tuple[int, int]]:
    groups = table["component"].to_numpy()
    cuts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]])) if len(groups) else []
    return zip(cuts, cuts[1:])


def _links(width: int, part: int, whole: int):
    def run(table: pa.Table) -> pa.Table:
        table, sets = _sets(table, width)
        keys = table["key"].to_numpy()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, high in _groups(table):
            first = linked_members(sets[low:high], part, whole)
            more = first != np.arange(high - low)
            a.append(keys[low:high][more])
            b.append(keys[low:high][first[more]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def _linked_with_first(width: int, part: int, whole: int):
    """Whether each member of a group is linked with the group's smallest key, which every block has."""

    def run(table: pa.Table) -> pa.Table:
        table, sets = _sets(table, width)
        linked = np.zeros(len(sets), bool)
        for low, high in _groups(table):
            for i in range(low, high):
                common = len(np.intersect1d(sets[low], sets[i], assume_unique=True))
                linked[i] = whole * common >= part * (len(sets[low]) + len(sets[i]) - common)
        return pa.table({"key": table["key"], "component": table["component"], "linked": linked})

    return run


def _verified(texts: DataFrame, sizes: DataFrame, packs: int, rule: tuple[int, int, int]) -> DataFrame:
    """Links (``a``, ``b``) that connect what is linked within the groups of ``texts`` (``key``, ``component``, ``text``).

    ``sizes`` has the ``blocks`` of each group. In a group of several blocks, the members linked with the
    smallest key need no comparison with each other; only the rest are compared with all.
    """
    one, several = sizes.where("blocks = 1"), sizes.where("blocks > 1")
    pack = F.pmod(F.xxhash64("component"), F.lit(packs))
    none = F.lit(0).cast("long")
    small = texts.join(one, "component").select("key", "component", "text", pack.alias("pack"), none.alias("low"), none.alias("high"))
    large = texts.join(several, "component").withColumn("low", F.pmod(F.xxhash64("key"), F.col("blocks")))
    everywhere = F.explode(F.sequence(none, F.col("blocks") - 1))
    firsts = large.where("key = component").withColumn("low", everywhere)
    judged = large.where("key > component").unionByName(firsts).groupBy("component", "low").applyInArrow(_linked_with_first(*rule), "key long, component long, linked boolean")
    judged = tables.stored(judged, "judged")
    rest = judged.where("not linked").select("key", "component")
    parts = rest.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    all_members = large.join(parts, "component").withColumn("high", F.explode(F.sequence(none, F.col("parts") - 1)))
    others = large.join(parts, "component").join(rest, ["key", "component"], "left_semi").withColumns({"high": F.pmod(F.xxhash64("key"), F.col("parts")), "low": everywhere})
    columns = ["key", "component", "text", pack.alias("pack"), "low", "high"]
    tasks = small.union(all_members.select(*columns)).union(others.select(*columns))
    links = tasks.groupBy("pack", "low", "high").applyInArrow(_links(*rule), "a long, b long")
    return links.union(judged.where("linked and key > component").select("key", "component"))


def near_duplicates(docs: DataFrame, width: int = 5, part: int = 80, whole: int = 100) -> DataFrame:
    """Components of ``docs`` (``doc_id`` long, ``text``) linked at a shingle similarity of ``part / whole`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable) and ``kept`` (whether that is its own). Texts with equal sets are one
    class from the start, so only different sets are compared. A text shorter than ``width`` words is
    one shingle; an empty or NULL text has none and is linked with nothing. A NULL id counts as smallest.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("id"), "text")
    # a smaller set is linked with equal sets only
    least_size = -(-part // (whole - part)) if part < whole else 2**31
    sketched = tables.stored(rows.mapInArrow(_sketches(width, least_size), SKETCH), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    classes = tables.stored(classes, "classes")
    found = _candidate_groups(classes.where(f"n_shingles >= {least_size}"), part / whole - SLACK)
    groups = tables.stored(found.withColumnRenamed("id", "key").join(classes.select("key", "id", "n_shingles"), "key"), "groups")

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))
    sizes = groups.groupBy("component").agg(blocks.alias("blocks"))
    likely = tables.likely_in(rows, groups, "id")
    texts = tables.stored(likely.join(groups.select("key", "id", "component"), "id").drop("id"), "candidates")
    reached = components(_verified(texts, tables.stored(sizes, "sizes"), 1 + groups.count() // BLOCK, (width, part, whole)))

    named = classes.select("key", "id").join(reached.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    named = named.join(least, "component").select("key", "least")
    smallest = F.coalesce("least", "id")
    return sketched.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key")).join(named, "key", "left").select(
        F.when(F.col("id") != LOWEST, F.col("id")).alias("doc_id"),
        "n_shingles",
        F.when(smallest != LOWEST, smallest).alias("component_id"),
        (F.col("id") == smallest).alias("kept"),
    )


def document_near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, over three-word shingles at a similarity of 0.85."""
    return near_duplicates(tables.read(spark, folder, "documents"), width=3, part=85)
