"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import arrays, tables

FEATURES = 2048
#: Documents to learn from in each language, at most about so many.
MOST_PER_LANGUAGE = 2000
#: Below this difference between the two nearest codewords a prediction is flagged as ambiguous.
AMBIGUOUS = 0.1
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """A row of bits (-1 or 1) for each language.

    Up to five languages get every way to divide them in two; more get random words, the best
    separated of 200 draws, of about ten bits for each doubling of their number.
    """
    if languages <= 5:
        halves = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(halves or [(1,)], float).T.reshape(max(languages, 1), -1)
    rng, bits = np.random.default_rng(0), 10 * int(np.ceil(np.log2(languages)))
    draws = [rng.choice((-1.0, 1.0), (languages, bits)) for _ in range(200)]
    return max(draws, key=lambda m: -(m @ m.T - bits * np.eye(languages)).max())


def profile(part: arrays.Texts) -> np.ndarray:
    """For each text the square roots of its hashed counts of two and three bytes, in lower case, at length one."""
    n = len(part.offsets) - 1
    lower = np.where((part.data > 64) & (part.data < 91), part.data + 32, part.data).astype(np.uint32)
    owner = np.repeat(np.arange(n), np.diff(part.offsets))
    total = np.zeros(n * FEATURES)
    for width in (2, 3):
        if len(lower) >= width:
            code = sum(lower[i : len(lower) - width + 1 + i] << (8 * i) for i in range(width)) + np.uint32(width << 24)
            slot = (code * np.uint32(2654435761)) >> 21
            inside = owner[: len(code)] == owner[width - 1 :]
            total += np.bincount((owner[: len(code)] * FEATURES + slot)[inside], minlength=n * FEATURES)
    rooted = np.sqrt(total.reshape(n, FEATURES))
    return (rooted / np.maximum(np.linalg.norm(rooted, axis=1, keepdims=True), 1e-9)).astype(np.float32)


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest language, its probability, and how much nearer it is than the next.

        The distance to a codeword is the mean exponential loss of its bits, so a classifier that is sure weighs more than one that is not.
        """
        margins = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.exp(-np.clip(3 * margins[:, None, :] * self.codes[None], -20, 20)).mean(axis=2)
        near = np.exp(-2 * (loss - loss.min(axis=1, keepdims=True)))
        ordered = np.sort(loss, axis=1)
        gap = ordered[:, 1] - ordered[:, 0] if len(self.languages) > 1 else np.full(len(loss), np.inf)
        return loss.argmin(axis=1), near.max(axis=1) / near.sum(axis=1), gap


def fit(profiles: np.ndarray, languages: np.ndarray, ridge: float = 1e-2) -> Model:
    """One linear classifier for each bit, by regularised least squares, all languages weighing the same."""
    names, known = np.unique(languages, return_inverse=True)
    codes = codewords(len(names))
    x = np.concatenate([profiles, np.ones((len(profiles), 1), np.float32)], axis=1).astype(np.float32)
    weight = (1 / np.bincount(known) / len(names))[known][:, None].astype(np.float32)
    gram = (x * weight).T @ x + ridge * np.eye(x.shape[1], dtype=np.float32) / 10
    return Model(names.tolist(), codes, np.linalg.solve(gram, (x * weight).T @ codes[known].astype(np.float32)))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrays.texts(batch.column("text")):
            own = [row.tobytes() for row in profile(part).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(part.row, len(own)), pa.array(own, pa.binary())], names=["lang", "profile"])


def _predictions(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.texts(batch.column("text")):
                n = len(part.offsets) - 1
                best, score, gap = model.decode(profile(part))
                columns = [pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(score.astype(float)), pa.array(gap < AMBIGUOUS)]
                rows = batch.slice(part.row, n)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("letters"), *columns], names=["doc_id", "letters", "lang_pred", "score", "ambiguous"])

    return run


def train(docs: DataFrame, most: int = MOST_PER_LANGUAGE) -> Model | None:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``), or None if no text has one."""
    marked = docs.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "text", "lang")
    sizes = marked.groupBy("lang").count()
    chosen = marked.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1e6 * most) / F.col("count"))
    found = chosen.select("lang", "text").mapInArrow(_profiles, "lang string, profile binary").toArrow()
    if not found.num_rows:
        return None
    profiles = np.frombuffer(b"".join(found["profile"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit(profiles, np.array(found["lang"].to_pylist()))


def identified(docs: DataFrame, model: Model | None) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``, ``ambiguous``) of ``docs`` (``doc_id`` long, ``text``).

    A NULL text or one without any letter is ``und`` with score 0, as is every text without a model.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    found = rows.mapInArrow(_predictions(model), "doc_id long, letters boolean, lang_pred string, score double, ambiguous boolean")
    return found.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
        (~F.col("letters") | F.col("ambiguous")).alias("ambiguous"),
    )


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents of three folds in four."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = tables.in_fold("doc_id", 4, 2)
    found = identified(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
