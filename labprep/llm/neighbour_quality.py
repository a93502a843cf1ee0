"""Text quality by a vote of the nearest labelled documents.

A text is counted over a fixed set of word forms: letter case, length, the mark at the end, and
whether the word repeats the one before. A truncated singular value decomposition of the labelled
texts' weighted counts gives a latent space. Labelled vectors are broadcast; every document is
compared with all of them by blocks of cosine products, and its nearest ones vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import WordTable

ENDS = {c: i for i, group in enumerate((".", ",;:", "!?", "#*$%&|<>~^=_", "()[]{}\"'", "0123456789"), 2) for c in group}
CASES, LENGTHS = 5, 4
FORMS = CASES * LENGTHS * 8
TERMS = FORMS + 3  # repeated words, words seen before in the text, repeated lines


def word_forms(words: list[bytes]) -> np.ndarray:
    """The form of each word as a number below ``FORMS``."""
    out = np.empty((len(words), 1), np.int64)
    for i, raw in enumerate(words):
        w = raw.decode()
        case = 0 if w.islower() else 1 if w.istitle() else 2 if w.isupper() else 3 if any(map(str.isalpha, w)) else 4
        end = 1 if w[-1].isalpha() else ENDS.get(w[-1], 0)
        out[i] = (case * LENGTHS + min(len(w) // 5, LENGTHS - 1)) * 8 + end
    return out


class FormCounter:
    """Shares of word forms and of repetition in a text."""

    def __init__(self):
        self.words = WordTable(word_forms, limit=300_000)

    def __call__(self, text: str | None) -> np.ndarray:
        raw = (text or "").encode()
        out = np.zeros(TERMS)
        if not (words := raw.split()):
            return out
        numbers = self.words.numbers(words)
        out[:FORMS] = np.bincount(self.words.rows[numbers, 0], minlength=FORMS)
        out[FORMS] = (numbers[1:] == numbers[:-1]).sum()
        out[FORMS + 1] = max(0, len(words) - len(np.unique(numbers)) - 0.5 * len(words))
        lines = [x for x in raw.split(b"\n") if x.strip()]
        out[FORMS + 2] = len(words) * (1 - len(set(lines)) / max(1, len(lines)))
        return np.sqrt(out / len(words))


@dataclass(frozen=True)
class NeighbourModel:
    """The latent space and the labelled vectors in it."""

    weights: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        v = (counts * self.weights) @ self.space
        return (v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The neighbours' mean label, weighted by similarity; texts without words score 0."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        at = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, at, 1), 0) ** 8 + 1e-9
        score = (weight * self.labels[at]).sum(1) / weight.sum(1)
        return np.where(counts.any(1), np.clip(score, 0, 1), 0.0)


def count_forms(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Form counts and labels of a bounded table of ``text`` and ``label``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = FormCounter()
        for rows in batches:
            yield pd.DataFrame({"counts": [counter(t).tolist() for t in rows["text"]], "label": rows["label"]})

    rows = texts.mapInPandas(count, "counts array<double>, label int").toPandas().sort_values("label", kind="stable")
    return np.array(rows["counts"].tolist(), float).reshape(-1, TERMS), rows["label"].to_numpy(float)


def fit_neighbours(labelled: DataFrame, dimensions: int = 32, neighbours: int = 15) -> NeighbourModel:
    """The model of a bounded table of ``text`` and ``label`` (0 or 1); without rows all texts score 0.5."""
    counts, labels = count_forms(labelled)
    if not len(labels):
        return NeighbourModel(np.ones(TERMS), np.eye(TERMS), np.zeros((0, TERMS)), labels, neighbours)
    weights = 1 + np.log((1 + len(labels)) / (1 + (counts > 0).sum(0)))
    _, _, axes = np.linalg.svd(counts * weights, full_matrices=False)
    model = NeighbourModel(weights, axes[:dimensions].T, np.zeros(0), labels, neighbours)
    return NeighbourModel(weights, model.space, model.embed(counts), labels, neighbours)


def quality_score(spark, text: Column, model: NeighbourModel) -> Column:
    """The score of a text, from 0 to 1; null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = FormCounter()
        for texts in batches:
            counts = np.array([counter(t) for t in texts]).reshape(-1, TERMS)
            blocks = [shared.value.score(counts[i : i + 500]) for i in range(0, len(counts), 500)]
            yield pd.Series(np.concatenate(blocks) if blocks else np.zeros(0))

    return score(text)


def score_quality(docs: DataFrame, model: NeighbourModel, threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``score`` and ``predicted`` for every row of ``docs``, repeated ones included.

    Null and empty texts score 0, null ids stay null, other columns are not read, an empty table
    gives no rows.
    """
    scored = docs.select(F.col(id_col), quality_score(docs.sparkSession, F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
