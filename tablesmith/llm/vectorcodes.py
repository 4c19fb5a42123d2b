"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned by k-means in whole numbers, so results are exact and don't depend on how the rows are spread. The
nearest entry is found by a geometric near-neighbour access tree over the entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import tables

SCALE = 4096
#: Square roots are wrong by less than this share; distances are widened by it before anything is ruled out.
SLACK = 2.0**-50
#: Largest size of a whole component, so that a squared distance over 64 components fits a long.
LARGEST = 1 << 27


class Node(NamedTuple):
    """Split points among the entries, the distances from each to the nearest and farthest entry under each, and the trees below."""

    splits: list[int]
    low: np.ndarray
    high: np.ndarray
    below: list[Node | None]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = a - b
    return np.einsum("...i,...i->...", d, d)


def access_trees(books: np.ndarray) -> list[Node]:
    """A tree for each codebook; none if they have no entries."""
    return [access_tree(book) for book in books if len(book)]


def access_tree(entries: np.ndarray, members: list[int] | None = None, degree: int = 4) -> Node:
    """The tree over ``entries`` (whole numbers, one row each). Split points lie far from each other; every other entry goes under the nearest."""
    members = list(range(len(entries))) if members is None else members
    splits = [members[0]]
    nearest = squared(entries[members], entries[members[0]])
    while len(splits) < min(degree, len(members)):
        rest = [i for i, m in enumerate(members) if m not in splits]
        splits.append(members[max(rest, key=lambda i: (nearest[i], -i))])
        nearest = np.minimum(nearest, squared(entries[members], entries[splits[-1]]))
    under: list[list[int]] = [[] for _ in splits]
    for m in members:
        if m not in splits:
            under[int(np.argmin(squared(entries[splits], entries[m])))].append(m)
    distance = [[np.sqrt(squared(entries[[s, *group]], entries[p])) for s, group in zip(splits, under)] for p in splits]
    low = np.array([[d.min() for d in row] for row in distance]) * (1 - SLACK)
    high = np.array([[d.max() for d in row] for row in distance]) * (1 + SLACK)
    return Node(splits, low, high, [access_tree(entries, group, degree) if group else None for group in under])


def nearest_entries(tree: Node, entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point; of equally near ones the lowest number.

    All points go down the tree together. A split point's distance rules out, for each point, the entries that lie surely
    farther than the best so far: strictly farther, so that ties are left to the comparison of whole squared distances.
    """
    best = np.full(len(points), np.iinfo(np.int64).max)
    number = np.full(len(points), len(entries))

    def visit(node: Node, rows: np.ndarray) -> None:
        open_ = np.ones((len(rows), len(node.splits)), bool)
        for i, split in enumerate(node.splits):
            at = np.flatnonzero(open_[:, i])
            own = rows[at]
            exact = squared(points[own], entries[split])
            better = (exact < best[own]) | ((exact == best[own]) & (split < number[own]))
            best[own[better]], number[own[better]] = exact[better], split
            distance, limit = np.sqrt(exact)[:, None], np.sqrt(best[own])[:, None] * (1 + SLACK)
            bound = np.maximum(distance * (1 - SLACK) - node.high[i], node.low[i] - distance * (1 + SLACK))
            open_[at] &= bound * (1 - SLACK) <= limit
        for j, child in enumerate(node.below):
            if child and open_[:, j].any():
                visit(child, rows[open_[:, j]])

    if len(points):
        visit(tree, np.arange(len(points)))
    return number, best


def _parts(column: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors of whole numbers as (part, vector, position in the part)."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat.reshape(len(column), parts, -1).transpose(1, 0, 2))


def whole_numbers(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``vector`` in whole steps of 1/4096, rounded down, without those that lack it or a finite component in it.

    An empty vector counts as missing, and a component beyond 32,768 in size as 32,768. All vectors have the same length.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).withColumn(vector, whole)


def learn(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of ``rows`` (``vec_id``, ``embedding`` in whole numbers) as (part, entry, position in the part).

    They start as the vectors with the smallest ids, those with equal ids by content. A round is one pass over the
    rows: each task adds up its vectors by entry, and only these sums are shuffled. An entry that no part chose stays.
    """
    first = rows.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    width = len(first[0].embedding) // parts if first else 0
    books = np.array([r.embedding for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        sums = rows.select("embedding").mapInArrow(_adder(books), "cell int, count long, total array<long>")
        totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)]
        books = books.copy()
        # one row for each entry of each part
        for row in sums.groupBy("cell").agg(F.sum("count").alias("count"), *totals).collect():
            books[row.cell // len(first), row.cell % len(first)] = [row[f"t{i}"] // row["count"] for i in range(width)]
    return books


def _adder(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = access_trees(books)
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in filter(len, batches):
            for part, points in enumerate(_parts(batch.column(0), len(books))):
                number, _ = nearest_entries(trees[part], books[part], points)
                counts[part] += np.bincount(number, minlength=books.shape[1])
                np.add.at(totals[part], number, points)
        used = np.flatnonzero(counts)
        columns = [pa.array(used, pa.int32()), pa.array(counts.ravel()[used]), pa.array(totals.reshape(counts.size, -1)[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cell", "count", "total"])

    return run


def encoded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to the entries, for ``embedding``."""
    names = [c for c in rows.columns if c not in ("embedding", "code", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = access_trees(books)
        for batch in filter(len, batches):
            found = [nearest_entries(trees[part], books[part], points) for part, points in enumerate(_parts(batch.column("embedding"), len(books)))]
            numbers = np.stack([number for number, _ in found], 1).astype(np.uint8)
            codes = [row.tobytes().hex() for row in numbers]
            columns = [*(batch.column(n) for n in names), pa.array(codes, pa.string()), pa.array(sum(error for _, error in found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "code", "error"])

    kept = rows.select(*names, "embedding")
    schema = kept.drop("embedding").schema.add("code", "string").add("error", "long")
    return kept.mapInArrow(run, schema)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks by part, entry and position, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors, the error of each, and the error of all vectors with the same label."""
    rows = tables.read(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    rows = tables.stored(whole_numbers(rows), "vectors")
    books = learn(rows)
    codes = tables.stored(encoded(rows, books), "codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    both = codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return both.select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
