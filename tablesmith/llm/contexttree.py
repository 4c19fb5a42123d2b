"""Language-model scores by context-tree weighting over the bytes of a text.

A text is its words in order, each closed by a space, and an end mark. A byte is eight binary
decisions. Each decision has a tree of contexts, the last zero to five bytes, which reach into the words before. In every
context the bits seen are coded by the Krichevsky-Trofimov estimate, and the weighted mixture over all ways to
prune the tree is what predicts. A context never seen in training predicts as its parent does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm import arrays, tables

DEPTH = 5
#: Words and contexts are looked up once for each chunk of about so many bytes of text.
CHUNK_BYTES = 16_000_000
#: Bytes of text spelled at once, and rows that a task passes on at once: each takes memory in every task.
SLICE_BYTES, BATCH_ROWS = 1 << 19, 1 << 16
END_WORD = np.uint64(1)
#: Word hashes have the highest bit set, so that they are negative as longs; contexts are not.
_WORD = np.uint64(1 << 63)

SCORES = "doc_id long, n_tokens long, n_known long, n_bytes long, train_tokens long, base_score double, score double"


class Units(NamedTuple):
    """The distinct tokens or spelled bytes of some texts as ascending keys, and the number of the text at each place where they stand.

    The places of key ``i`` are ``first[i]`` to ``first[i + 1] - 1``.
    """

    keys: np.ndarray
    first: np.ndarray
    text: np.ndarray

    def sums(self, values: np.ndarray, texts: int) -> np.ndarray:
        """For each text the sum of its keys' ``values``, as often as they stand there."""
        return np.bincount(self.text, np.repeat(values, np.diff(self.first)), texts)


def grouped(keys: np.ndarray, text: np.ndarray) -> Units:
    """Units of ascending ``keys``, one for each place."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    return Units(keys[first[:-1]], first, text)


def units(part: arrays.Texts) -> tuple[Units, Units]:
    """The tokens of the texts, and their bytes in context."""
    words = arrays.words(part)
    counts = np.diff(words.first)
    tokens = np.full(len(words.hash) + len(counts), END_WORD | _WORD)
    tokens[np.arange(len(words.hash)) + np.repeat(np.arange(len(counts)), counts)] = words.hash | _WORD
    order = np.argsort(tokens)
    text, placed = spelling(words)
    # key and text in one number, as plain numbers sort several times faster than places do
    placed <<= np.uint64(16)
    placed |= text.astype(np.uint64)
    placed.sort()
    return grouped(tokens[order], np.repeat(np.arange(len(counts)), counts + 1)[order]), grouped(placed >> np.uint64(16), placed.astype(np.uint16))


def spelling(words: arrays.Words) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts' words, the spaces behind them and the end marks (line feeds): the text's number, and the key of context and byte.

    A key has the nearest byte of the context highest, and zeros where the text had not begun.
    """
    counts, size = np.diff(words.first), words.end - words.start
    texts = np.repeat(np.arange(len(counts)), counts)
    length = np.bincount(texts, size + 1, len(counts)).astype(np.int64) + 1
    end = np.cumsum(length)
    text = np.zeros(end[-1] if len(end) else 0, np.uint8)
    text[np.cumsum(size + 1) - 1 + texts] = 32
    text[end - 1] = 10
    # what is left are the bytes of the words, in order
    text[text == 0] = words.lower[arrays.in_words(words.lower)]
    # the bytes of each key, lowest first
    keys = np.zeros((len(text), 8), np.uint8)
    keys[:, 0] = text
    for back in range(1, DEPTH + 1):
        keys[back:, DEPTH + 1 - back] = text[:-back]
        begun = (end - length)[:, None] + np.arange(back)
        keys[begun[begun < end[:, None]], DEPTH + 1 - back] = 0
    return np.repeat(np.arange(len(counts), dtype=np.int32), length), keys.view("<u8").ravel()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 1/2, by Stirling's series after seven steps up."""
    low = sum(np.log(x + i) for i in range(7))
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - low


class Level(NamedTuple):
    """Nodes of one depth: zeros and ones seen, the logarithm of the weighted probability, and the weight of stopping there."""

    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stop: np.ndarray

    def estimate(self, bit: np.ndarray, node: np.ndarray) -> np.ndarray:
        return (np.where(bit, self.ones[node], self.zeros[node]) + 0.5) / (self.zeros[node] + self.ones[node] + 1)


def level(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> Level:
    """``below``: for each node the sum of the children's weighted logarithms; None at the deepest level."""
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)
    if below is None:
        return Level(zeros, ones, own, np.ones(len(own)))
    weighted = np.logaddexp(own, below) - np.log(2)
    return Level(zeros, ones, weighted, np.exp(own - np.log(2) - weighted))


def mixed(here: Level, node: np.ndarray, bit: np.ndarray, deeper: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The prediction at ``node``: its own estimate and the deeper one, or its own where nothing deeper was ``seen``."""
    own, stop = here.estimate(bit, node), here.stop[node]
    return np.where(seen, stop * own + (1 - stop) * deeper, own)


def subtree(keys: np.ndarray, counts: np.ndarray, top: int = 2):
    """For each of the eight decisions of the bytes in ``keys``, the tree of contexts from depth ``top`` down.

    Yields the decision's node in the byte, the bit taken, the node at depth ``top`` and its :class:`Level`, the prediction there, and whether it was seen.
    """
    byte, context = keys & np.uint64(255), keys >> np.uint64(8)
    for i in range(8):
        node = (np.uint64(1 << i) | (byte >> np.uint64(8 - i))).astype(np.uint64)
        bit = (byte >> np.uint64(7 - i)) & np.uint64(1) > 0
        places, levels, below = {}, {}, None
        for depth in range(DEPTH, top - 1, -1):
            _, first, places[depth] = np.unique((context >> np.uint64(8 * (DEPTH - depth))) << np.uint64(8) | node, return_index=True, return_inverse=True)
            n = len(first)
            if depth < DEPTH:
                below = np.bincount(places[depth][child], levels[depth + 1].weighted, n)
            levels[depth] = level(np.bincount(places[depth], counts * ~bit, n), np.bincount(places[depth], counts * bit, n), below)
            child = first
        at = places[DEPTH]
        prediction, seen = levels[DEPTH].estimate(bit, at), (levels[DEPTH].zeros + levels[DEPTH].ones)[at] > 0
        for depth in range(DEPTH - 1, top - 1, -1):
            prediction = mixed(levels[depth], places[depth], bit, prediction, seen)
            seen = (levels[depth].zeros + levels[depth].ones)[places[depth]] > 0
        yield node.astype(np.int64), bit, places[top], levels[top], prediction, seen


def _tops(table: pa.Table) -> pa.Table:
    """What the two highest levels need of the contexts that share their last two bytes."""
    keys = table["key"].to_numpy().astype(np.uint64)
    out = []
    for node, _, at, found, _, _ in subtree(keys, table["n"].to_numpy().astype(float)):
        own = np.zeros(len(found.zeros), np.int64)
        own[at] = node
        out.append((own, found.zeros, found.ones, found.weighted))
    node, zeros, ones, weighted = map(np.concatenate, zip(*out))
    last = np.full(len(node), int(keys[0] >> np.uint64(8 * DEPTH)))
    return pa.table({"last": last, "node": node, "zeros": zeros, "ones": ones, "weighted": weighted})


def _predictions(last: Level, root: Level) -> Callable:
    """``last``: the level of one byte of context, by 256 * byte + node; ``root``: of none, by node."""

    def run(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().astype(np.uint64)
        before = int(keys[0] >> np.uint64(8 * DEPTH)) * 256
        total = np.zeros(len(keys))
        for node, bit, _, _, prediction, seen in subtree(keys, table["n"].to_numpy().astype(float)):
            near = mixed(last, before + node, bit, prediction, seen)
            total += np.log10(mixed(root, node, bit, near, (last.zeros + last.ones)[before + node] > 0))
        return pa.table({"key": table["key"].combine_chunks(), "value": total})

    return run


def byte_probabilities(counts: DataFrame) -> DataFrame:
    """(``key``, ``value``): the logarithm of each byte's probability in its context, from ``counts`` (``key``, ``n``).

    Contexts are grouped by their last two bytes; the levels above have at most 65,536 nodes and are put together on the driver.
    """
    grouped = counts.groupBy(F.shiftright("key", 8 * (DEPTH - 1)).alias("suffix"))
    tops = grouped.applyInArrow(_tops, "last long, node long, zeros double, ones double, weighted double")
    found = tops.groupBy("last", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toPandas()
    at, wide = found["last"] * 256 + found["node"], np.zeros((3, 65536))
    wide[:, at] = found[["zeros", "ones", "weighted"]].to_numpy().T
    last = level(*wide)
    narrow = np.stack([last.zeros, last.ones, np.where(last.zeros + last.ones > 0, last.weighted, 0)]).reshape(3, 256, 256).sum(axis=1)
    return grouped.applyInArrow(_predictions(last, level(*narrow)), "key long, value double")


def added(keys: np.ndarray, counts: np.ndarray, more: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct ``keys`` and their ``counts``, with those of ``more`` and ``n`` added."""
    at = np.searchsorted(keys, more)
    known = at < len(keys)
    known[known] = keys[at[known]] == more[known]
    counts[at[known]] += n[known]
    new = ~known
    return np.insert(keys, at[new], more[new]), np.insert(counts, at[new], n[new])


def _needed(table: pa.Table) -> pa.Table:
    """The distinct tokens and contexts of a chunk, with their counts in its training texts."""
    chunk, trains = table["chunk"][0].as_py(), table["trains"].to_numpy()
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in _texts(table["text"]):
        for found in units(part):
            n = np.add.reduceat(trains[part.row :][found.text], found.first[:-1], dtype=np.int64)
            keys, counts = added(keys, counts, found.keys, n)
    found = pa.table({"chunk": np.full(len(keys), chunk), "key": keys.view(np.int64), "n": counts})
    return pa.Table.from_batches(found.to_batches(BATCH_ROWS), found.schema)


def _texts(column: pa.ChunkedArray) -> Iterator[arrays.Texts]:
    row = 0
    for chunk in column.chunks:
        for part in arrays.texts(chunk, SLICE_BYTES):
            yield part._replace(row=row + part.row)
        row += len(chunk)


def _score(train_tokens: int, vocabulary: int) -> Callable:
    def run(docs: pa.Table, values: pa.Table) -> pa.Table:
        order = np.argsort(values["key"].to_numpy())
        keys, value = values["key"].to_numpy()[order], values["value"].to_numpy()[order]
        out = np.zeros((5, len(docs)))
        for part in _texts(docs["text"]):
            tokens, spelled = units(part)
            counts, predicted = (value[np.searchsorted(keys, u.keys.view(np.int64))] for u in (tokens, spelled))
            base = np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
            n = len(part.offsets) - 1
            sums = np.bincount(tokens.text, minlength=n), tokens.sums(counts > 0, n), np.bincount(spelled.text, minlength=n), tokens.sums(base, n), spelled.sums(predicted, n)
            out[:, part.row : part.row + n] = sums
        columns = [*out[:3].astype(np.int64), np.full(len(docs), train_tokens), *out[3:]]
        return pa.table([docs["doc_id"], *map(pa.array, columns)], names=[c.split()[0] for c in SCORES.split(", ")])

    return run


def scores(docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` (``doc_id`` long, ``text``, ``trains``), learned from those that ``trains`` marks.

    Returns for each row the numbers of tokens, of tokens known from training and of spelled bytes; ``score``, the logarithm
    (base 10) of the text's probability; and ``base_score``, the same by the frequencies of whole words alone. The
    code length is ``-score * log2(10) / n_bytes`` bits for each byte. An empty or NULL text is the end mark alone.
    Counts and predictions are joined to chunks of the text, each word and context once for each chunk, so
    neither is ever held as a whole by one task.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("trains", F.lit(False)).alias("trains"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    needed = rows.groupBy("chunk").applyInArrow(_needed, "chunk long, key long, n long")
    # a key has one row for each chunk at most
    counted = tables.stored(needed.select("chunk", "key", F.sum("n").over(Window.partitionBy("key")).alias("n")), "counts")
    known = counted.groupBy("key").agg(F.first("n").alias("n"))
    train_tokens, vocabulary = known.where("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    predictions = byte_probabilities(tables.stored(known.where("key >= 0"), "contexts"))
    words = counted.where("key < 0").select("chunk", "key", F.col("n").cast("double").alias("value"))
    delivered = words.union(counted.where("key >= 0").select("chunk", "key").join(predictions, "key").select("chunk", "key", "value"))
    return rows.groupBy("chunk").cogroup(delivered.groupBy("chunk")).applyInArrow(_score(train_tokens, vocabulary), SCORES)


def document_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from four folds in five."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    held_out = tables.in_fold("doc_id", 5, 1)
    found = scores(docs.withColumn("trains", ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", (-F.col("score") * F.log2(F.lit(10.0)) / F.col("n_bytes")).alias("bits_per_byte"))
