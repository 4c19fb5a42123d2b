"""Text quality by a support vector machine over n-gram indicators scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import arrays, samples, tables

#: Hashed byte trigrams; after them the patterns of up to eight words, each equal to the one before it or not.
TRIGRAMS, REPEATS = 1 << 15, 256
FEATURES = TRIGRAMS + REPEATS
#: Labelled documents to learn from, at most about so many.
MOST_LABELLED = 8000
#: Score from which a text counts as good.
ACCEPTED = 0.3


def indicators(part: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text of ``part``: rows, ascending, and features."""
    n = len(part.offsets) - 1
    present = np.zeros((n, FEATURES), bool)
    owner = np.repeat(np.arange(n), np.diff(part.offsets))
    data = part.data.astype(np.uint32)
    grams = (data[:-2] | (data[1:-1] << 8) | (data[2:] << 16)) if len(data) > 2 else data[:0]
    inside = owner[:-2] == owner[2:] if len(data) > 2 else np.zeros(0, bool)
    present[owner[:-2][inside], ((grams * np.uint32(2654435761)) >> 17)[inside]] = True
    words = arrays.words(part)
    if len(words.hash) > 8:
        same = np.concatenate([[False], words.hash[1:] == words.hash[:-1]])
        pattern = sum(same[i : len(same) - 7 + i].astype(np.int64) << i for i in range(8))
        owner = np.repeat(np.arange(n), np.diff(words.first))
        inside = owner[:-7] == owner[7:]
        present[owner[:-7][inside], TRIGRAMS + pattern[inside]] = True
    return np.divmod(np.flatnonzero(present), FEATURES)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrays.texts(batch.column("text")):
            rows, features = indicators(part)
            cuts = np.searchsorted(rows, np.arange(len(part.offsets)))
            own = [features[a:b].astype(np.uint16).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(part.row, len(own)), pa.array(own, pa.binary())], names=["label", "features"])


class Model(NamedTuple):
    """For each feature its weight times its ratio and its squared ratio; the bias; and the slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much likelier each feature is in label 1 than in label 0, as a logarithm, smoothed by one."""
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == k] or [np.zeros(0, np.int64)]), minlength=FEATURES) + 1.0 for k in (0, 1)]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_descent(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model, by dual coordinate descent.

    Each text is a vector of its features' ratios, scaled to length one, and a constant for the bias.
    """
    signs, weights, bias = np.where(labels > 0, 1.0, -1.0), np.zeros(FEATURES), 0.0
    lengths = np.array([max(1e-9, np.sqrt((ratios[r] ** 2).sum())) for r in rows])
    share = np.clip(len(labels) / (2 * np.maximum(1, np.bincount((labels > 0).astype(int), minlength=2))), 0.1, 10)
    most = cost * share[(labels > 0).astype(int)]
    alpha, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            row = rows[i]
            margin = signs[i] * ((weights[row] * ratios[row]).sum() / lengths[i] + bias)
            now = min(max(alpha[i] - (margin - 1) / 2, 0.0), most[i])
            if now != alpha[i]:
                step = (now - alpha[i]) * signs[i]
                weights[row] += step * ratios[row] / lengths[i]
                bias += step
                alpha[i] = now
    return weights, bias


def margins(rows: np.ndarray, features: np.ndarray, n: int, scaled: np.ndarray, squares: np.ndarray, bias: float) -> np.ndarray:
    return np.bincount(rows, scaled[features], n) / np.sqrt(np.maximum(np.bincount(rows, squares[features], n), 1e-18)) + bias


def calibration(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``margin``, by Newton steps on smoothed labels."""
    positive, x = labels.sum(), np.stack([margin, np.ones(len(margin))], axis=1)
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit to texts given as arrays of distinct features. With a single label or none, every score is its share."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros((2, FEATURES)), 0.0, 0.0, float(np.log(share / (1 - share))))
    # margins for the calibration come from a model that has not seen the text
    unseen, half = np.zeros(len(rows)), np.arange(len(rows)) % 2
    for k in (0, 1):
        known = [r for r, h in zip(rows, half) if h != k]
        ratios = log_count_ratios(known, labels[half != k])
        weights, bias = dual_descent(known, labels[half != k], ratios)
        for i in np.flatnonzero(half == k):
            own = ratios[rows[i]]
            unseen[i] = (weights[rows[i]] * own).sum() / max(1e-9, np.sqrt((own**2).sum())) + bias
    ratios = log_count_ratios(rows, labels)
    weights, bias = dual_descent(rows, labels, ratios)
    return Model(np.stack([weights * ratios, ratios**2]), bias, *calibration(unseen, labels))


def probabilities(model: Model, column: pa.Array) -> np.ndarray:
    """The probability of label 1 of each text of an Arrow column."""
    scaled, squares = model.weights
    found = [np.zeros(0)]
    for part in arrays.texts(column):
        margin = margins(*indicators(part), len(part.offsets) - 1, scaled, squares, model.bias)
        found.append(1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30))))
    return np.concatenate(found)


def _scores(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(probabilities(model, batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score], names=["doc_id", "score"])

    return run


def _accepted(model: Model, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(probabilities(model, batch.column("text")) >= least))

    return run


def train(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> Model:
    """Learn ``label`` of ``labels`` from the texts of ``docs``, from about ``most`` labelled ones at most."""
    chosen = samples.about(samples.labelled(docs, labels, label), most)
    found = chosen.select("label", "text").mapInArrow(_features, "label int, features binary").toArrow()
    rows = [np.frombuffer(x, np.uint16).astype(np.int64) for x in found["features"].to_pylist()]
    return fit(rows, found["label"].to_numpy())


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(``doc_id``, ``score``) of ``docs`` (``doc_id`` long, ``text``): the probability of label 1.

    An empty or NULL text has no features and gets the score of the bias alone.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scores(model), "doc_id long, score double")


def accepted(docs: DataFrame, model: Model, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``least`` or more, with all their columns."""
    return docs.mapInArrow(_accepted(model, least), docs.schema)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled documents of four folds in five."""
    docs, labels = tables.read(spark, folder, "documents").select("doc_id", "text"), tables.read(spark, folder, "labels")
    held_out = tables.in_fold("doc_id", 5, 0)
    model = train(docs.where(~held_out), labels, "quality")
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
