"""Toxicity by a factorization machine over hashed terms and their pairwise interactions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import arrays, samples, tables

#: Slots for hashed terms, and bytes of a word's beginning that count as a term of their own.
TERMS, STEM = 1 << 20, 6
#: Size of a term's factor; labelled documents to learn from, at most about so many.
FACTORS, MOST_LABELLED = 4, 16_000
#: Least chi-squared contrast between the labels for a term, and for a pair of terms, of which there are far more.
OWN_CONTRAST, PAIR_CONTRAST = 8, 60
#: Terms in fewer than one text in so many are not paired; least number of texts that hold both terms of a pair.
PAIRED, TOGETHER = 100, 10
_LETTER = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def terms(part: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashed terms of the texts: words without punctuation, and their first six bytes."""
    letters = arrays.Texts(part.row, np.where(_LETTER[part.data], part.data, 32).astype(np.uint8), part.offsets)
    words = arrays.words(letters)
    owner = np.repeat(np.arange(len(part.offsets) - 1), np.diff(words.first))
    long = words.end - words.start > STEM
    at = words.start[long]
    stems = arrays.joined(words.lower.astype(np.uint64), at, STEM)
    return np.concatenate([owner, owner[long]]), (np.concatenate([words.hash, stems]) % np.uint64(TERMS)).astype(np.int64)


def counted(rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct (row, term) once, with the logarithm of one more than its count."""
    keys, counts = np.unique(rows * TERMS + found, return_counts=True)
    return keys // TERMS, keys % TERMS, np.log1p(counts)


class Model(NamedTuple):
    """The known terms (sorted), the weight and factors of each, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, rows: np.ndarray, at: np.ndarray, x: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 of ``n`` texts; ``at`` are places in ``terms``."""
        total = self.bias + np.bincount(rows, self.weights[at] * x, n)
        for f in self.factors.T:
            total += (np.bincount(rows, f[at] * x, n) ** 2 - np.bincount(rows, (f[at] * x) ** 2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def interacting(rows: np.ndarray, found: np.ndarray, labels: np.ndarray, both: np.ndarray, toxic: np.ndarray, width: int = 512) -> np.ndarray:
    """Terms of a pair whose texts bear label 1 far more or less often than the two terms alone would tell.

    ``both`` and ``toxic`` hold the number of texts with each term, of either label and of label 1. Texts are counted
    for all pairs of frequent terms by products of 0/1 matrices, ``width`` terms by ``width`` at a time.
    """
    n, base = len(labels), labels.mean()
    frequent = np.flatnonzero(both >= max(n / PAIRED, TOGETHER))
    place = np.full(TERMS, -1, np.int32)
    place[frequent] = np.arange(len(frequent))
    at = place[found]
    order = np.flatnonzero(at >= 0)
    order = order[np.argsort(at[order], kind="stable")].astype(np.int32)
    at, texts = at[order], rows[order].astype(np.int32)

    def holding(first: int) -> np.ndarray:
        a, b = np.searchsorted(at, [first, first + width])
        block = np.zeros((n, min(width, len(frequent) - first)), np.float32)
        block[texts[a:b], at[a:b] - first] = 1
        return block

    lift = toxic[frequent] / np.maximum(both[frequent], 1) - base
    marked = np.zeros(len(frequent), bool)
    for i in range(0, len(frequent), width):
        left = holding(i)
        left_ones = left[labels == 1]
        for j in range(i, len(frequent), width):
            right = holding(j)
            together, ones = left.T @ right, left_ones.T @ right[labels == 1]
            share = np.clip(base + lift[i:i + width, None] + lift[None, j:j + width], 0.02, 0.98)
            far = (together >= TOGETHER) & ((ones - together * share) ** 2 > PAIR_CONTRAST * together * share * (1 - share))
            far &= np.arange(i, i + far.shape[0])[:, None] < np.arange(j, j + far.shape[1])
            marked[i:i + width] |= far.any(axis=1)
            marked[j:j + width] |= far.any(axis=0)
    return frequent[marked]


def fit(rows: np.ndarray, found: np.ndarray, x: np.ndarray, labels: np.ndarray, epochs: int = 300) -> Model:
    """Fit to texts given as (row, term, value), by adaptive gradient steps on the logistic loss.

    Most words of a language say nothing about either label. Kept are the terms whose share of texts differs
    between the labels, and those that tell the labels apart only together with another term. With a single label
    or none, every score is its share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, FACTORS)), bias)
    both = np.bincount(found, minlength=TERMS)
    toxic = np.bincount(found, labels[rows], TERMS)
    expected = both * labels.mean()
    contrast = np.where(both > 2, (toxic - expected) ** 2 / np.maximum(expected * (1 - labels.mean()), 1e-9), 0)
    known = np.union1d(np.flatnonzero(contrast > OWN_CONTRAST), interacting(rows, found, labels, both, toxic))
    place = np.full(TERMS, -1)
    place[known] = np.arange(len(known))
    kept = place[found] >= 0
    rows, at, x = rows[kept], place[found[kept]], x[kept]
    rng, n = np.random.default_rng(0), len(labels)
    weights, factors = np.zeros(len(known)), rng.normal(0, 0.05, (len(known), FACTORS))
    seen = [np.full(len(known), 1e-8), np.full((len(known), FACTORS), 1e-8)]
    for _ in range(epochs):
        error = Model(known, weights, factors, bias).score(rows, at, x, n) - labels
        bias -= 0.5 * error.mean()
        pull = error[rows] * x
        slope = [np.bincount(at, pull, len(known)) / n + 1e-4 * weights, np.empty_like(factors)]
        for k, f in enumerate(factors.T):
            rest = np.bincount(rows, f[at] * x, n)[rows] - f[at] * x
            slope[1][:, k] = np.bincount(at, pull * rest, len(known)) / n + 1e-4 * f
        for value, s, total in zip((weights, factors), slope, seen):
            total += s**2
            value -= 0.1 * s / np.sqrt(total)
    return Model(known, weights, factors, bias)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrays.texts(batch.column("text")):
            rows, found = terms(part)
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(len(part.offsets)))
            own = [np.unique(found[order[a:b]], return_counts=True) for a, b in zip(cuts, cuts[1:])]
            columns = [pa.array([v[i].astype(np.uint32).tobytes() for v in own], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(part.row, len(own)), *columns], names=["label", "terms", "counts"])


def _scores(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(TERMS, -1, np.int32)
        place[model.terms] = np.arange(len(model.terms))
        for batch in batches:
            for part in arrays.texts(batch.column("text")):
                n = len(part.offsets) - 1
                rows, found = terms(part)
                known = place[found] >= 0
                rows, found, x = counted(rows[known], found[known])
                score = model.score(rows, place[found], x, n)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.row, n), pa.array(score)], names=["doc_id", "score"])

    return run


def _gathered(chosen: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`fit` takes, of a bounded sample of labelled texts."""
    sample = chosen.select("label", "text").mapInArrow(_terms, "label int, terms binary, counts binary").toArrow()
    found, counts = (np.frombuffer(b"".join(sample[c].to_pylist()), np.uint32) for c in ("terms", "counts"))
    sizes = np.array([len(v) // 4 for v in sample["terms"].to_pylist()], np.int64)
    return np.repeat(np.arange(len(sizes)), sizes), found.astype(np.int64), np.log1p(counts, dtype=np.float32), sample["label"].to_numpy()


def train(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> Model:
    """Learn ``label`` of ``labels`` from the texts of ``docs``, from about ``most`` labelled ones at most."""
    return fit(*_gathered(samples.about(samples.labelled(docs, labels, label), most)))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(``doc_id``, ``score``) of ``docs`` (``doc_id`` long, ``text``): the probability of label 1.

    A text without known terms, an empty or NULL one included, gets the score of the bias alone.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scores(model), "doc_id long, score double")


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled documents of four folds in five."""
    docs, labels = tables.read(spark, folder, "documents").select("doc_id", "text"), tables.read(spark, folder, "labels")
    held_out = tables.in_fold("doc_id", 5, 0)
    model = train(docs.where(~held_out), labels, "toxic")
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
