"""Toxicity by weak supervision: many lexicon and pattern voters, a label model, a linear classifier.

Voters are words and word beginnings that occur almost only in texts labelled toxic, or that are
frequent almost only there: some languages build toxic words from harmless syllables, which clean texts
hold now and then. A generative model estimates by expectation maximisation how often each voter fires
on toxic and on clean texts, and how voters correlate beyond that; correlated voters share their weight,
and the given label is one more voter. A logistic regression then learns the model's posterior labels
from how often each voter fires.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import WordTable

STEMS = (4, 5, 6)  # letters of a word's beginning that can be a pattern
LETTERS = re.compile(r"[^\W\d_]+")
FREQUENT = 0.01  # share of a text's words from which a word beginning is frequent


def stems(word: str) -> list[str]:
    return [word[:n] for n in STEMS if len(word) >= n]


def find_voters(labelled: DataFrame, least: int = 4, precision: float = 0.85, most: int = 300) -> dict[str, bool]:
    """Word beginnings found in at least ``least`` toxic texts and hardly in others, the widest first.

    The value tells whether that only holds for texts in which the beginning is frequent.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for text, label in zip(rows["text"], rows["label"], strict=True):
                found = Counter(s for w in LETTERS.findall((text or "").lower()) for s in stems(w))
                enough = FREQUENT * len((text or "").encode().split())
                yield pd.DataFrame({"stem": list(found), "often": [n >= enough for n in found.values()], "label": label}, dtype=object)

    both = F.explode(F.when(F.col("often"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("frequent")
    counts = labelled.mapInPandas(split, "stem string, often boolean, label int").select("stem", both, "label").groupBy(
        "stem", "frequent").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    rows = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= precision * F.col("n"))).orderBy(
        F.desc("toxic"), F.length("stem"), "stem", "frequent").limit(4 * most).collect()
    voters: dict[str, bool] = {}
    for row in sorted(rows, key=lambda r: (r["frequent"], len(r["stem"]))):
        # A shorter pattern covers its extensions, and one that need not be frequent covers itself.
        if not any(row["stem"].startswith(v) for v in voters):
            voters[row["stem"]] = row["frequent"]
    rank = {(r["stem"], r["frequent"]): i for i, r in enumerate(rows)}
    return dict(sorted(voters.items(), key=rank.__getitem__)[:most])


class Votes:
    """How often each voter fires on a text."""

    def __init__(self, voters: list[str], frequent: list[bool]):
        self.voters = {v: i for i, v in enumerate(voters, 1)}
        self.frequent = np.array(frequent, bool)
        self.words = WordTable(self.measure)

    def measure(self, words: list[bytes]) -> np.ndarray:
        """For each word the voter of its beginning, and the one that only fires if the beginning is frequent."""
        get = self.voters.get
        out = np.zeros((len(words), 2), np.int32)
        for i, raw in enumerate(words):
            for word in LETTERS.findall(raw.decode().lower()):
                for stem in stems(word):
                    if hit := get(stem):
                        out[i, int(self.frequent[hit - 1])] = hit
        return out

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        if not words:
            return np.zeros(len(self.voters))
        hits = self.words.look_up(words).ravel()
        votes = np.bincount(hits[hits > 0], minlength=len(self.voters) + 1)[1:].astype(float)
        votes[self.frequent & (votes < FREQUENT * len(words))] = 0
        return votes


def label_posteriors(fired: np.ndarray, prior: float, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each text is toxic, and each voter's weight after correlations.

    ``fired`` has a row per text and a column per voter, true where the voter fired.
    """
    fired = fired.astype(float)
    toxic = np.where(fired.any(1), 0.9, 0.02)
    weight = np.ones(fired.shape[1])
    for _ in range(rounds):
        rates = [(fired.T @ p + 0.1) / (p.sum() + 1) for p in (toxic, 1 - toxic)]
        rest = fired - toxic[:, None] * rates[0] - (1 - toxic)[:, None] * rates[1]
        scale = np.sqrt((rest**2).sum(0)) + 1e-9
        shared = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1)
        weight = 1 / np.maximum(1, (shared * (shared > 0.1)).sum(0))
        gain = fired @ (weight * np.log(rates[0] / rates[1])) + (1 - fired) @ (
            weight * np.log((1 - rates[0]) / (1 - rates[1])))
        toxic = 1 / (1 + np.exp(-np.clip(gain + np.log(prior / (1 - prior)), -30, 30)))
    return toxic, weight


def features(votes: np.ndarray) -> np.ndarray:
    """A constant, each voter's capped count, and the capped total."""
    total = votes.sum(1, keepdims=True)
    return np.hstack([np.ones((len(votes), 1)), np.minimum(votes, 3), total > 0, np.minimum(total, 5)])


@dataclass(frozen=True)
class ToxicityModel:
    voters: list[str]
    frequent: list[bool]  # whether a voter only fires where it is frequent
    weights: np.ndarray

    def score(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(votes) @ self.weights, -30, 30)))


def fit_toxicity(labelled: DataFrame, steps: int = 800) -> ToxicityModel:
    """The classifier of a bounded table of ``text`` and ``label``; without toxic rows all texts score low."""
    found = find_voters(labelled)
    voters, frequent = list(found), list(found.values())

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes = Votes(voters, frequent)
        for rows in batches:
            yield pd.DataFrame({"votes": [votes(t).tolist() for t in rows["text"]], "label": rows["label"]})

    rows = labelled.mapInPandas(vote, "votes array<double>, label int").toPandas()
    votes = np.array(rows["votes"].tolist(), float).reshape(len(rows), len(voters))
    weights = np.zeros(len(voters) + 3)
    weights[0] = -4.0
    if len(rows) and voters:
        given = np.column_stack([votes > 0, rows["label"] == 1])
        target, _ = label_posteriors(given, float(np.clip(rows["label"].mean(), 0.01, 0.99)))
        x = features(votes)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            weights -= 1.0 * (x.T @ (p - target) / len(x) + 1e-5 * weights)
            weights[1:] = np.maximum(weights[1:], 0)  # a voter that fires never lowers the score
    return ToxicityModel(voters, frequent, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``score`` and ``predicted`` for every row of ``docs``, repeated ones included.

    Null and empty texts count as texts where no voter fires, null ids stay null, other columns are
    not read, an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        votes = Votes(shared.value.voters, shared.value.frequent)
        for texts in batches:
            yield pd.Series(shared.value.score(np.array([votes(t) for t in texts]).reshape(len(texts), -1)))

    scored = docs.select(F.col(id_col), score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
