"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and gives every position a probability per
language; a document's probabilities are the mean over its positions. Words are separate sequences,
so each distinct word runs through the network once per worker. Training is back-propagation
through time in NumPy on a bounded sample of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import WordTable, free_name, sample_rows

LONGEST = 24  # bytes of one sequence; longer words are read in several
GROUP_WORDS = 20_000  # words of the texts that are looked up together


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Direction:
    """One direction of the network. ``w``: input weights per byte, ``u`` and ``v``: recurrent ones."""

    @staticmethod
    def create(rng: np.random.Generator, hidden: int) -> dict[str, np.ndarray]:
        scale = 1 / np.sqrt(hidden)
        return {"w": rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32),
                "u": rng.normal(0, scale, (hidden, 2 * hidden)).astype(np.float32),
                "v": rng.normal(0, scale, (hidden, hidden)).astype(np.float32)}

    @staticmethod
    def run(p: dict, x: np.ndarray, there: np.ndarray, training: bool) -> tuple[np.ndarray, list]:
        """The states after each byte and, for training, what each step computed."""
        n, hidden = len(x), len(p["v"])
        h, states, steps = np.zeros((n, hidden), np.float32), np.empty((x.shape[1], n, hidden), np.float32), []
        for t in range(x.shape[1]):
            a = p["w"][x[:, t]]
            gates = sigmoid(a[:, : 2 * hidden] + h @ p["u"])
            update, reset = gates[:, :hidden] * there[:, t, None], gates[:, hidden:]
            new = np.tanh(a[:, 2 * hidden :] + (reset * h) @ p["v"])
            if training:
                steps.append((h, gates[:, :hidden], update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        return states, steps

    @staticmethod
    def gradients(p: dict, x: np.ndarray, steps: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
        out, hidden = {k: np.zeros_like(v) for k, v in p.items()}, len(p["v"])
        dh = np.zeros_like(d_states[0])
        for t in reversed(range(len(steps))):
            h, gate, update, reset, new = steps[t]
            dh = dh + d_states[t]
            d_new = dh * update * (1 - new**2)
            d_gate = dh * (new - h) * update * (1 - gate)
            d_mix = d_new @ p["v"].T
            d_reset = d_mix * h * reset * (1 - reset)
            d_gates = np.hstack([d_gate, d_reset])
            out["v"] += (reset * h).T @ d_new
            out["u"] += h.T @ d_gates
            np.add.at(out["w"], x[:, t], np.hstack([d_gates, d_new]))
            dh = dh * (1 - update) + d_mix * reset + d_gates @ p["u"].T
        return out


def pad(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the words, the same reversed, and which places hold a byte."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = int(sizes.max())
    x = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    y = np.frombuffer(b"".join(w[::-1].ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    return x, y, (np.arange(width) < sizes[:, None]).astype(np.float32)


@dataclass
class ByteNetwork:
    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    out: dict[str, np.ndarray]

    def positions(self, words: list[bytes], training: bool = False):
        """Per position and word the language probabilities, and what training needs."""
        x, y, there = pad(words)
        sizes = there.sum(1).astype(int)
        a, steps_a = Direction.run(self.forward, x, there, training)
        b, steps_b = Direction.run(self.backward, y, there, training)
        turn = np.maximum(sizes - 1 - np.arange(x.shape[1])[:, None], 0)  # place of a position in the reversed word
        at = (turn, np.arange(len(words)))
        both = np.concatenate([a, b[at]], axis=2)
        z = both @ self.out["m"] + self.out["c"]
        z = np.exp(z - z.max(2, keepdims=True))
        return z / z.sum(2, keepdims=True), both, there, (x, steps_a), (y, steps_b), at

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """Per word the summed probabilities of its positions and their number; zeros without a letter."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        parts = [(i, w[k : k + LONGEST]) for i, w in enumerate(words)
                 if w.isalpha() or any(map(str.isalpha, w.decode())) for k in range(0, len(w), LONGEST)]
        parts.sort(key=lambda p: len(p[1]))
        for k in range(0, len(parts), 2048):
            at, block = zip(*parts[k : k + 2048], strict=True)
            probabilities, _, there, *_ = self.positions(list(block))
            np.add.at(out, list(at), np.column_stack([np.einsum("tnk,nt->nk", probabilities, there), there.sum(1)]))
        return out

    def train(self, words: list[bytes], targets: np.ndarray, steps: int, rng: np.random.Generator,
              batch: int = 256, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of every position."""
        groups = [self.forward, self.backward, self.out]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in g.items()} for g in groups]
        hidden = len(self.forward["v"])
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(words), batch)
            p, both, there, (x, steps_a), (y, steps_b), at = self.positions([words[i] for i in pick], training=True)
            dz = p.copy()
            dz[:, np.arange(batch), targets[pick]] -= 1
            dz *= there.T[:, :, None] / there.sum()
            d_both = dz @ self.out["m"].T
            d_back = np.zeros_like(d_both[:, :, hidden:])
            np.add.at(d_back, at, d_both[:, :, hidden:])
            gradients = [Direction.gradients(self.forward, x, steps_a, d_both[:, :, :hidden]),
                         Direction.gradients(self.backward, y, steps_b, d_back),
                         {"m": np.einsum("tnh,tnk->hk", both, dz), "c": dz.sum((0, 1))}]
            now = rate * (1 - step / (steps + 1))
            for group, grads, moment in zip(groups, gradients, moments, strict=True):
                for k, g in grads.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    group[k] -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)


def text_sums(texts: Iterable[str | None], table: WordTable) -> Iterator[np.ndarray]:
    """Per text the summed rows of its words, zeros without a word.

    Texts bring few new words each, so those of several texts are measured in one call.
    """
    def sums() -> Iterator[np.ndarray]:
        rows = table.look_up(words) if words else np.zeros((0, 1))
        return (rows[first:end].sum(0, dtype=np.float64) for first, end in pairwise([0, *accumulate(sizes)]))

    words, sizes = [], []
    for text in texts:
        found = (text or "").encode().split()
        words += found
        sizes.append(len(found))
        if len(words) >= GROUP_WORDS:
            yield from sums()
            words, sizes = [], []
    yield from sums()


def fit_languages(docs: DataFrame, max_docs: int = 3000, words_per_doc: int = 60, hidden: int = 16, steps: int = 800,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """The network trained on at most ``max_docs`` documents with a language; None if there are none."""
    known = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                found = sorted({w[:LONGEST] for w in (text or "").encode().split()})
                picked = np.random.default_rng(len(found)).permutation(len(found))[:words_per_doc]
                yield pd.DataFrame({"lang": lang, "word": [found[i] for i in picked]}, dtype=object)

    rows = known.join(sample_rows(known, max_docs, id_col), id_col).select("text", "lang").mapInPandas(
        words, "lang string, word binary").toPandas().sort_values(["lang", "word"])
    if rows.empty:
        return None
    languages = sorted(set(rows["lang"]))
    rng = np.random.default_rng(7)
    network = ByteNetwork(languages, Direction.create(rng, hidden), Direction.create(rng, hidden),
                          {"m": rng.normal(0, 0.1, (2 * hidden, len(languages))).astype(np.float32),
                           "c": np.zeros(len(languages), np.float32)})
    network.train([bytes(w) for w in rows["word"]], rows["lang"].map(languages.index).to_numpy(), steps, rng)
    return network


def predict_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every row of ``docs``, repeated ones included.

    Texts that are null or have no letter are ``und`` with score 0, as is everything without a
    trained network. Null ids stay null, other columns are not read, an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shared.value
        table = net and WordTable(net.word_sums)
        for texts in batches:
            out = []
            for total in text_sums(texts, table) if net else repeat(np.zeros(1), len(texts)):
                best = int(total[:-1].argmax()) if total[-1] else -1
                out.append((net.languages[best], min(1.0, total[best] / total[-1])) if total[-1] else ("und", 0.0))
            yield pd.DataFrame(out, columns=["lang_pred", "score"]).astype({"lang_pred": object})

    name = free_name(docs, "predicted")
    return docs.select(F.col(id_col), predict(F.col(text_col)).alias(name)).select(id_col, f"{name}.*")
