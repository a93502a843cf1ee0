"""Personal data by rules and a character-level bidirectional LSTM with CRF transitions.

Rules find e-mail addresses, IP addresses, card and phone numbers. The network learns from the rules'
spans in a bounded sample of windows, and finds similar spans whose form the rules don't accept.
All these kinds contain a digit or an ``@``, so windows lie around such characters. Windows overlap;
each character takes its label from the window that sees most of its surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.llm.byte_language import sigmoid
from labprep.llm.text import sample_rows

KINDS = ("email", "ip", "card", "phone")
STATES = 1 + 2 * len(KINDS)  # outside, then first and further characters of each kind
WINDOW, STEP, MARGIN = 48, 24, 12
FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"

MARKS = re.compile("[0-9@]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the rules' matches, leftmost first and without overlaps within a kind."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            last = m.end()
            out.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    if not MARKS.search(text):
        return out
    for m in DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i : i + 4])) + 3
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in parts[i : i + 4]):
                out.append((start, 1, end))
            start = end + 1
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(out)


def windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover every digit and ``@`` with its surroundings."""
    out, covered = [], -1
    for m in MARKS.finditer(text):
        while m.start() + MARGIN >= covered:
            follows = out and m.start() - MARGIN <= covered
            out.append(covered - STEP if follows else max(0, m.start() - MARGIN))
            covered = out[-1] + WINDOW
    return out


def characters(text: str, starts: list[int]) -> np.ndarray:
    """Symbols of the windows: ASCII as it is, other letters 128, the rest 129, 0 beyond the end."""
    out = np.zeros((len(starts), WINDOW), np.int64)
    for row, start in zip(out, starts, strict=True):
        part = text[start : start + WINDOW]
        row[: len(part)] = [c if (c := ord(x)) < 128 else 128 if x.isalpha() else 129 for x in part]
    return out


def lstm(p: dict, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states by place, and what the gradients need."""
    hidden = len(p["u"])
    h = c = np.zeros((len(x), hidden), np.float32)
    states, steps = [], []
    for t in range(x.shape[1]):
        a = p["w"][x[:, t]] + h @ p["u"]
        gates, new = sigmoid(a[:, : 3 * hidden]), np.tanh(a[:, 3 * hidden :])
        keep, take, show = np.split(gates, 3, axis=1)
        before, c = (h, c), keep * c + take * new
        h = show * np.tanh(c)
        steps.append((*before, keep, take, show, new, c))
        states.append(h)
    return np.stack(states, 1), steps


def lstm_gradients(p: dict, x: np.ndarray, steps: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
    out = {k: np.zeros_like(v) for k, v in p.items()}
    dh = dc = np.zeros_like(d_states[:, 0])
    for t in reversed(range(x.shape[1])):
        h, before, keep, take, show, new, c = steps[t]
        dh = dh + d_states[:, t]
        flat = np.tanh(c)
        dc = dc + dh * show * (1 - flat**2)
        da = np.hstack([dc * before * keep * (1 - keep), dc * new * take * (1 - take), dh * flat * show * (1 - show),
                        dc * take * (1 - new**2)])
        out["u"] += h.T @ da
        np.add.at(out["w"], x[:, t], da)
        dh, dc = da @ p["u"].T, dc * keep
    return out


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def crf_gradients(z: np.ndarray, moves: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the mean negative log-likelihood by emissions and transitions."""
    n, size, _ = z.shape
    ahead, back = [z[:, 0]], [np.zeros_like(z[:, 0])]
    for t in range(1, size):
        ahead.append(z[:, t] + log_sum(ahead[-1][:, :, None] + moves, 1))
        back.append(log_sum(moves + (z[:, size - t] + back[-1])[:, None, :], 2))
    back.reverse()
    total = log_sum(ahead[-1], 1)
    dz = np.exp(np.stack(ahead, 1) + np.stack(back, 1) - total[:, None, None])
    d_moves = np.zeros_like(moves)
    for t in range(1, size):
        d_moves += np.exp(ahead[t - 1][:, :, None] + moves + (z[:, t] + back[t])[:, None, :] - total[:, None, None]).sum(0)
    np.add.at(d_moves, (y[:, :-1], y[:, 1:]), -1)
    np.add.at(dz, (np.arange(n)[:, None], np.arange(size), y), -1)
    return dz / n, d_moves / n


@dataclass
class Tagger:
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    out: dict[str, np.ndarray]

    @staticmethod
    def create(hidden: int, rng: np.random.Generator) -> Tagger:
        def half() -> dict[str, np.ndarray]:
            return {"w": rng.normal(0, 0.2, (130, 4 * hidden)).astype(np.float32),
                    "u": rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden)).astype(np.float32)}

        return Tagger(half(), half(), {"m": rng.normal(0, 0.2, (2 * hidden, STATES)).astype(np.float32),
                                       "c": np.zeros(STATES, np.float32), "moves": np.zeros((STATES, STATES), np.float32)})

    def emissions(self, x: np.ndarray):
        a, steps_a = lstm(self.forward, x)
        b, steps_b = lstm(self.backward, x[:, ::-1])
        both = np.concatenate([a, b[:, ::-1]], axis=2)
        return both @ self.out["m"] + self.out["c"], both, steps_a, steps_b

    def train(self, x: np.ndarray, y: np.ndarray, steps: int, rng: np.random.Generator, batch: int = 64, rate: float = 0.02) -> None:
        groups = [self.forward, self.backward, self.out]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in g.items()} for g in groups]
        hidden = len(self.forward["u"])
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), batch)
            z, both, steps_a, steps_b = self.emissions(x[pick])
            dz, d_moves = crf_gradients(z, self.out["moves"], y[pick])
            d_both = dz @ self.out["m"].T
            gradients = [lstm_gradients(self.forward, x[pick], steps_a, d_both[:, :, :hidden]),
                         lstm_gradients(self.backward, x[pick][:, ::-1], steps_b, d_both[:, ::-1, hidden:]),
                         {"m": np.einsum("nth,ntk->hk", both, dz), "c": dz.sum((0, 1)), "moves": d_moves}]
            now = rate * (1 - step / (steps + 1))
            for group, grads, moment in zip(groups, gradients, moments, strict=True):
                for k, g in grads.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    group[k] -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely states of each window."""
        z, *_ = self.emissions(x)
        best, came = z[:, 0], []
        for t in range(1, x.shape[1]):
            options = best[:, :, None] + self.out["moves"]
            came.append(options.argmax(1))
            best = options.max(1) + z[:, t]
        path = [best.argmax(1)]
        for step in reversed(came):
            path.append(step[np.arange(len(x)), path[-1]])
        return np.stack(path[::-1], 1)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Start, kind and end of the network's spans, from all windows together."""
        starts = windows(text)
        label: dict[int, tuple[int, int]] = {}  # place -> distance from the window's edge, state
        for k in range(0, len(starts), 512):
            block = starts[k : k + 512]
            for start, states in zip(block, self.decode(characters(text, block)).tolist(), strict=True):
                for i, state in enumerate(states):
                    edge = min(i if start else WINDOW, WINDOW - 1 - i)
                    if edge >= label.get(start + i, (-1, 0))[0]:
                        label[start + i] = edge, state
        out: list[list[int]] = []
        for at in sorted(label):
            state = label[at][1]
            if not state or at >= len(text):
                continue
            kind = (state - 1) // 2
            if state % 2 == 0 and out and out[-1][2] == at and out[-1][1] == kind:
                out[-1][2] = at + 1
            else:
                out.append([at, kind, at + 1])
        return [tuple(x) for x in out]


def fit_tagger(docs: DataFrame, max_docs: int = 20_000, max_windows: int = 6000, hidden: int = 16, steps: int = 250,
               id_col: str = "doc_id", text_col: str = "text") -> Tagger | None:
    """The network trained on at most ``max_windows`` windows of ``max_docs`` documents; None without any."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for text in rows["text"].dropna():
                starts = windows(text)[:50]
                if starts:
                    states = np.zeros(len(text) + WINDOW, np.int64)
                    for start, kind, end in rule_spans(text):
                        states[start:end], states[start] = 2 * kind + 2, 2 * kind + 1
                    yield pd.DataFrame({"x": characters(text, starts).tolist(),
                                        "y": [states[s : s + WINDOW].tolist() for s in starts]})

    texts = docs.select(F.col(id_col), F.col(text_col).alias("text")).join(sample_rows(docs, max_docs, id_col), id_col)
    rows = texts.select("text").mapInPandas(cut, "x array<int>, y array<int>").orderBy(F.xxhash64("x"), "x", "y").limit(max_windows).toPandas()
    if rows.empty:
        return None
    rng = np.random.default_rng(11)
    tagger = Tagger.create(hidden, rng)
    tagger.train(np.array(rows["x"].tolist()), np.array(rows["y"].tolist()), steps, rng)
    return tagger


def text_findings(text: str | None, tagger: Tagger | None, least: int = 7) -> list[dict]:
    """All findings of a text by start and kind, in code points with the end exclusive.

    Kinds of the network's own spans begin with ``likely_``; they have at least ``least`` characters
    and overlap no rule's span.
    """
    if not text or not MARKS.search(text):
        return []
    rules = rule_spans(text)
    found = [(start, kind, KINDS[kind], end) for start, kind, end in rules]
    taken = np.zeros(len(text), bool)
    for start, _, end in rules:
        taken[start:end] = True
    found += [(start, kind + len(KINDS), f"likely_{KINDS[kind]}", end)
              for start, kind, end in (tagger.spans(text) if tagger else [])
              if end - start >= least and not taken[start:end].any() and MARKS.search(text, start, end)]
    return [dict(zip(("start", "rank", "kind", "end"), f, strict=True)) for f in sorted(found)]


def masked(text: str | None, findings: list[dict]) -> str | None:
    """``text`` with each finding replaced by its kind in angle brackets."""
    parts, at = [], 0
    for f in findings:
        if f["start"] >= at:
            parts += [text[at : f["start"]], f"<{f['kind'].removeprefix('likely_')}>"]
        at = max(at, f["end"])
    return "".join(parts) + text[at:] if parts else text


def personal_data(spark, text: Column, tagger: Tagger | None, least: int = 7) -> Column:
    """The ``text_findings`` of a text."""
    shared = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf(FINDINGS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_findings(t, shared.value, least) for t in texts], dtype=object)

    return scan(text)


def find_personal_data(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``findings`` of every row of ``docs``, repeated ones included.

    Null and empty texts have none, null ids stay null, other columns are not read, an empty table
    gives no rows.
    """
    return docs.select(F.col(id_col), personal_data(docs.sparkSession, F.col(text_col), tagger).alias("findings"))


def mask_personal_data(docs: DataFrame, tagger: Tagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with each finding in its text replaced by its kind in angle brackets; null texts stay null.

    Texts are searched and masked in one function, as a second one would take a Python worker of its own per core.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([masked(t, text_findings(t, shared.value)) for t in texts], dtype=object)

    return docs.withColumn(text_col, mask(F.col(text_col)))
