"""Benchmark items inside documents, by latent semantic retrieval and longest common subsequences."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import arrays, tables

#: A passage is two blocks of 16 words, and one begins at each block.
BLOCK = 16
#: Dimensions of the latent space, and the cosine from which a passage is compared word by word.
RANK, NEAR = 192, 0.3
#: Share of an item's words that a passage has in the same order to match it: by itself, or if it also has the answer.
MATCH, MATCH_WITH_ANSWER, ANSWER = 0.75, 0.55, 0.75
#: Telling words that a passage needs to be looked at; fewer if they are of an item whose match may have fewer.
LEAST_TELLING = 2
#: One task tells the different blocks of about so many bytes of text apart.
GROUP_BYTES = 16 << 20
#: The benchmark is held by every task, so it has a limit.
MOST_BENCHMARK_BYTES = 64 << 20

FOUND = "doc_id long, item_id long, overlap double, answer double, passage string"


class Items(NamedTuple):
    """Benchmark items: ids, words, the number of words before the answer, the vocabulary, and tables to look it up.

    A table has the vocabulary place of a word in the slot that its hash names. Words whose slot is taken go to the next table.
    """

    ids: list[int]
    words: list[np.ndarray]
    answer: list[int]
    vocabulary: np.ndarray
    tables: list[np.ndarray]

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, or -1."""
        out = np.full(len(hashes), -1)
        for i, table in enumerate(self.tables):
            at = table[slots(hashes, i, len(table))]
            out = np.where(self.vocabulary[at] == hashes, at, out)
        return out


def slots(hashes: np.ndarray, table: int, size: int) -> np.ndarray:
    return ((hashes >> np.uint64(11 * table % 41)) & np.uint64(size - 1)).astype(np.int64)


def lookup_tables(vocabulary: np.ndarray) -> list[np.ndarray]:
    size, left, out = 1 << (len(vocabulary).bit_length() + 6), np.arange(len(vocabulary)), []
    while len(left):
        table = np.zeros(size, np.int32)
        at = slots(vocabulary[left], len(out), size)
        table[at] = left
        left = left[table[at] != left]
        out.append(table)
    return out


def read_items(benchmark: DataFrame) -> Items | None:
    """The items of ``benchmark`` (``item_id``, ``text``) that have words, or None.

    The answer of an item is what follows its last line break, or its last fifth if it has one line.
    """
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; split it into parts of at most {MOST_BENCHMARK_BYTES}")
    ids, words, answer = [], [], []
    for item, text in rows.orderBy("item_id", "text").collect():
        body = text.strip()
        found = [arrays.words(p).hash for p in arrays.texts(pa.array([body]))][0]
        if len(found):
            head = body.rpartition("\n")[0]
            before = len(arrays.words(next(arrays.texts(pa.array([head])))).hash) if head else len(found) - max(1, len(found) // 5)
            ids.append(item), words.append(found), answer.append(before)
    if not ids:
        return None
    vocabulary = np.unique(np.concatenate(words))
    return Items(ids, words, answer, vocabulary, lookup_tables(vocabulary))


class Blocks(NamedTuple):
    """The known words of some texts: block and vocabulary place of each, and the first block of each text."""

    block: np.ndarray
    term: np.ndarray
    first: np.ndarray
    words: arrays.Words

    def passages(self) -> np.ndarray:
        """The blocks that are followed by another of the same text."""
        joined = np.ones(self.first[-1], bool)
        joined[self.first[1:][np.diff(self.first) > 0] - 1] = False
        return joined


class Weights(NamedTuple):
    """For each word of the vocabulary its inverse document frequency, and the share it has of the telling words that a passage needs.

    Both are 0 for words that are not telling.
    """

    idf: np.ndarray
    share: np.ndarray


def telling_weights(items: Items, counts: np.ndarray, total: int) -> Weights:
    """Weights of the vocabulary, from the number of blocks that have each word.

    The telling words are the rarest of each item, as many as it takes for any match to be looked at: whichever words
    a match lacks, and however it lies across the passages, one of them has the telling words that it needs.
    """
    share = np.zeros(len(counts))
    for words in items.words:
        places, size = items.places(words), len(words)
        least = math.ceil(MATCH_WITH_ANSWER * size - 1e-9)
        # passages side by side that a copy as long as the item can touch
        across = -(-((size - 2) // BLOCK + 2) // 2)
        needed = min(LEAST_TELLING, -(-least // across))
        rarest = places[np.argsort(counts[places], kind="stable")[: size - least + (needed - 1) * across + 1]]
        share[rarest] = np.maximum(share[rarest], 1 / needed)
    return Weights(np.where(share > 0, np.log((total + 2) / (counts + 1)), 0).astype(np.float32), share)


def blocks(items: Items, part: arrays.Texts) -> Blocks:
    words = arrays.words(part)
    counts = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(-(-counts // BLOCK))])
    owner = np.repeat(np.arange(len(counts)), counts)
    block = first[owner] + (np.arange(len(owner)) - words.first[owner]) // BLOCK
    term = items.places(words.hash)
    known = term >= 0
    return Blocks(block[known], term[known], first, words)


class Passages(NamedTuple):
    """The passages worth a look: their first blocks, the rows of their two blocks, and the row and vocabulary place of each telling word.

    Passages share blocks, so a block has one row. A passage without a second block has the last row there, which is empty.
    """

    start: np.ndarray
    first: np.ndarray
    second: np.ndarray
    rows: int
    row: np.ndarray
    term: np.ndarray

    def vectors(self, weighted: np.ndarray) -> np.ndarray:
        """Sums over the words of each passage of the rows of ``weighted``."""
        size = np.bincount(self.row, minlength=self.rows)
        start = np.cumsum(size) - size
        sums = np.zeros((self.rows, weighted.shape[1]), np.float32)
        for i in range(size.max(initial=0)):
            has = np.flatnonzero(size > i)
            sums[has] += weighted[self.term[start[has] + i]]
        return sums[self.first] + sums[self.second]

    def add_to_words(self, total: np.ndarray, vectors: np.ndarray) -> None:
        """Add to each word's row of ``total`` the vectors of the passages that have it, as often as they do."""
        sums = np.zeros((self.rows, total.shape[1]), np.float32)
        sums[self.first] = vectors
        sums[self.second] += vectors
        order = np.argsort(self.term, kind="stable")
        if len(order):
            starts = np.flatnonzero(np.diff(self.term[order], prepend=-1))
            total[self.term[order][starts]] += np.add.reduceat(sums[self.row[order]], starts, axis=0)


def passages(found: Blocks, share: np.ndarray) -> Passages:
    telling = share[found.term] > 0
    block, term = found.block[telling], found.term[telling]
    reached = np.bincount(block, share[term], found.first[-1])
    joined = found.passages()
    chosen = np.flatnonzero(reached + np.where(joined, np.append(reached[1:], 0), 0) >= 1 - 1e-9)
    used = np.zeros(found.first[-1] + 1, bool)
    used[chosen] = True
    used[chosen[joined[chosen]] + 1] = True
    row, rows = np.cumsum(used) - 1, int(used.sum()) + 1
    own = used[block]
    return Passages(chosen, row[chosen], np.where(joined[chosen], row[chosen] + 1, rows - 1), rows, row[block[own]], term[own])


def _dealt_blocks(items: Items, groups: int) -> Callable:
    """The blocks of the texts in ``groups`` chosen by their words: their keys, how many known words each has, and the places of these.

    Blocks with the same words have the same key, and are passed on once for each slice of the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.texts(batch.column("text")):
                found = blocks(items, part)
                if not found.first[-1]:
                    continue
                size = np.diff(found.first)
                inside = np.arange(found.first[-1]) - np.repeat(found.first[:-1], size)
                key = arrays.mix(np.add.reduceat(arrays.mix(found.words.hash), np.repeat(found.words.first[:-1], size) + inside * BLOCK))
                chosen = np.unique(key, return_index=True)[1]
                chosen = chosen[np.argsort(key[chosen] % np.uint64(groups), kind="stable")]
                # the words of a block once each, in the order of the chosen blocks
                rank = np.full(len(key), -1)
                rank[chosen] = np.arange(len(chosen))
                own = rank[found.block]
                words = np.sort(((own << 32) + found.term)[own >= 0])
                words = words[np.diff(words, prepend=-1) > 0]
                known, term = np.bincount(words >> 32, minlength=len(chosen)), words.astype(np.int32)
                group, low = np.unique(key[chosen] % np.uint64(groups), return_index=True)
                cuts, ends = [*low, len(chosen)], np.concatenate([[0], np.cumsum(known)])
                columns = [(key[chosen], cuts), (known.astype(np.uint8), cuts), (term, ends[cuts])]
                packed = [pa.array([values[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()) for values, at in columns]
                yield pa.RecordBatch.from_arrays([pa.array(group.astype(np.int64)), *packed], names=["group", "keys", "known", "terms"])

    return run


def _block_counts(vocabulary: int) -> Callable:
    """The number of different blocks of a group that have each word; the place after the last word stands for the blocks."""

    def run(table: pa.Table) -> pa.Table:
        keys, known, terms = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("keys", np.uint64), ("known", np.uint8), ("terms", np.int32)))
        different = np.zeros(len(keys), bool)
        different[np.unique(keys, return_index=True)[1]] = True
        counts = np.append(np.bincount(terms[np.repeat(different, known)], minlength=vocabulary), different.sum())
        return pa.table({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    return run


def block_counts(texts: DataFrame, items: Items) -> np.ndarray:
    """For each word of the vocabulary the number of different blocks of all ``texts`` that have it, and last the number of blocks."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = texts.mapInArrow(_dealt_blocks(items, 1 + size // GROUP_BYTES), "group long, keys binary, known binary, terms binary")
    shares = dealt.groupBy("group").applyInArrow(_block_counts(len(items.vocabulary)), "term long, n long")
    sums = shares.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(items.vocabulary) + 1)
    counts[sums["term"]] = sums["n"]
    return counts


def _gram(items: Items, weighted: np.ndarray, weights: Weights) -> Callable:
    """The task's share of ``A.T @ (A @ start)``, where a row of ``A`` is a passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weighted.shape)
        for batch in batches:
            for part in arrays.texts(batch.column("text")):
                found = passages(blocks(items, part), weights.share)
                found.add_to_words(total, found.vectors(weighted))
        total *= weights.idf[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], names=["term", *(f"v{i}" for i in range(total.shape[1]))])

    return run


def latent_space(texts: DataFrame, items: Items) -> tuple[Weights, np.ndarray]:
    """Weights of the vocabulary, and their projection on the leading right singular vectors of all passages.

    A randomised decomposition: one pass counts the different blocks that have each word, so copies count once; one multiplies the Gram matrix of the passages with
    random vectors. The items count as passages too, with as much weight in all as those of the documents. What a task adds up depends on the benchmark's vocabulary alone, not on its share of the documents.
    """
    counts = block_counts(texts, items)
    weights = telling_weights(items, counts[:-1], counts[-1])
    idf = weights.idf
    rank = min(RANK, len(idf))
    start = np.linalg.qr(np.random.default_rng(0).normal(size=(len(idf), rank)))[0]
    names = [f"v{i}" for i in range(rank)]
    shares = texts.mapInArrow(_gram(items, (start * idf[:, None]).astype(np.float32), weights), "term long, " + ", ".join(f"{n} double" for n in names))
    found = shares.groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    product = np.zeros((len(idf), rank))
    product[found["term"]] = found[names]
    places = [items.places(w) for w in items.words]
    own = np.zeros_like(product)
    for p in places:
        np.add.at(own, p, (start[p] * idf[p, None]).sum(axis=0) * idf[p, None])
    product += own * max(1.0, np.trace(start.T @ product) / max(np.trace(start.T @ own), 1e-9))
    # Nystrom: the leading eigenvectors of the Gram matrix from its product with the start
    values, turn = np.linalg.eigh(start.T @ product)
    held = values > max(values.max(), 0) * 1e-9
    vectors = np.linalg.qr(product @ turn[:, held] / np.sqrt(values[held]))[0] if held.any() else start
    return weights, (vectors * idf[:, None]).astype(np.float32)


def common_length(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Longest common subsequence of an item, given as the bits where each word stands, and ``words``."""
    whole = (1 << length) - 1
    row = whole
    for w in words:
        if m := masks.get(w):
            both = row & m
            row = ((row + both) | (row - both)) & whole
    return length - row.bit_count()


def bits(words: np.ndarray) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, w in enumerate(words.tolist()):
        out[w] = out.get(w, 0) | 1 << i
    return out


def _matcher(items: Items, weights: Weights, space: np.ndarray) -> Callable[[pa.Array], dict[tuple[int, int], tuple[float, float, str]]]:
    """A search of a text column: for each row and item that match, their overlap, that of the answer, and the passage."""
    queries = np.stack([space[items.places(w)].sum(axis=0) for w in items.words])
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    whole = [bits(w) for w in items.words]
    answers = [bits(w[a:]) for w, a in zip(items.words, items.answer)]

    def run(column: pa.Array) -> dict[tuple[int, int], tuple[float, float, str]]:
        out: dict[tuple[int, int], tuple[float, float, str]] = {}
        for part in arrays.texts(column):
            found = blocks(items, part)
            looked_at = passages(found, weights.share)
            chosen, vectors = looked_at.start, looked_at.vectors(space)
            lengths = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            for low in range(0, len(chosen), 1 << 14):
                near = vectors[low : low + (1 << 14)] @ queries.T >= NEAR * lengths[low : low + (1 << 14)]
                at, item = np.nonzero(near)
                for p, q in zip(chosen[at + low].tolist(), item.tolist()):
                    row = int(np.searchsorted(found.first, p, "right")) - 1
                    begin, end = found.words.first[row], found.words.first[row + 1]
                    size = len(items.words[q])
                    # an item that the passage has a part of can begin or end outside it
                    middle = begin + (p - found.first[row]) * BLOCK
                    a, b = int(max(begin, middle - size)), int(min(end, middle + 2 * BLOCK + size))
                    words = found.words.hash[a:b].tolist()
                    overlap = common_length(whole[q], size, words) / size
                    if overlap < MATCH_WITH_ANSWER:
                        continue
                    answer = common_length(answers[q], size - items.answer[q], words) / max(1, size - items.answer[q])
                    key = (part.row + row, q)
                    if (overlap >= MATCH or answer >= ANSWER) and overlap > out.get(key, (0,))[0]:
                        text = part.data[found.words.start[a] : found.words.end[b - 1]].tobytes().decode()
                        out[key] = (overlap, answer, text)
        return out

    return run


def _search(items: Items, weights: Weights, space: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _matcher(items, weights, space)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[r], items.ids[q], *v) for (r, q), v in matches(batch.column("text")).items()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in FOUND.split(", ")])

    return run


def _unmatched(items: Items, weights: Weights, space: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _matcher(items, weights, space)
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[row for row, _ in matches(batch.column("text"))]] = False
            yield batch.filter(pa.array(clean))

    return run


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that ``docs`` (``doc_id`` long, ``text``) contain, whole or paraphrased.

    One row for each document and item: ``overlap`` and ``answer`` (shares of the item's and its answer's words found in the same
    order) and the ``passage``. Passages near an item in a latent space learned from all documents are compared with it word by word.
    NULL and empty texts and items match nothing; repeated rows are reported as often as they come.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = read_items(benchmark)
    if items is None:
        return docs.sparkSession.createDataFrame([], FOUND)
    return texts.mapInArrow(_search(items, *latent_space(texts.select("text"), items)), FOUND)


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has no item of ``benchmark`` as :func:`leaks` finds them, with all their columns."""
    items = read_items(benchmark)
    return docs if items is None else docs.mapInArrow(_unmatched(items, *latent_space(docs.select("text"), items)), docs.schema)


def document_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the passage."""
    return leaks(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
