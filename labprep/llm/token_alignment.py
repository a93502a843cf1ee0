"""Which tokens of two vocabularies cover the same bytes, over a whole corpus.

Two tokenizers cut the same bytes at different places. Where both cut, a group of tokens ends. A stretch of
text gives a *fragment*: the tokens before its first common cut, which may belong to a group that began
earlier, the groups closed inside it, and the tokens after its last common cut. Joining neighbouring
fragments is associative, so the stretches of a very long text are tokenized in different tasks and their
fragments joined as a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import free_name, stored, tokenizer_file

#: Both vocabularies start a new token at a single space between other characters, so a text can be tokenized
#: word by word there. The byte vocabulary does so at every white space after other text.
WORD_BREAK, WHITE_BREAK = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"(?<=\S)(?=[ \n])")
FAN_IN = 8  # fragments that one task joins at once

COUNTS = "valid boolean, n_a bigint, n_b bigint, n_groups bigint, pairs array<bigint>, times array<bigint>"
ALIGNED = "groups_sha256 string, " + COUNTS
FRAGMENT = ("number bigint, chunk bigint, cut boolean, head_a array<int>, head_b array<int>, tail_a array<int>, "
            "tail_b array<int>, groups string, " + COUNTS)


class Counts(NamedTuple):
    """Groups and links of closed groups. ``pairs`` holds each linked pair of ids once, ``times`` how often."""

    valid: bool
    n_a: int
    n_b: int
    n_groups: int
    pairs: np.ndarray
    times: np.ndarray


NOTHING = Counts(False, 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64))


class Fragment(NamedTuple):
    cut: bool  # whether there is a common cut; without one all tokens are in the head
    head_a: list[int]
    head_b: list[int]
    tail_a: list[int]
    tail_b: list[int]
    groups: str
    counts: Counts


def summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair once, with the sum of its times."""
    if not len(pairs):
        return pairs, times
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    starts = np.nonzero(np.r_[True, pairs[1:] != pairs[:-1]])[0]
    return pairs[starts], np.add.reduceat(times[order], starts)


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts under a byte-level vocabulary (A) and a piece vocabulary with byte fallback (B).

    Each distinct word is tokenized and aligned once per worker; the table is emptied once it holds ``limit``
    words, which only costs time.
    """

    def __init__(self, byte_model: bytes, piece_model: bytes, limit: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.limit = Tokenizer.from_str(byte_model.decode()), SentencePieceProcessor(model_proto=piece_model), limit
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        byte = byte_characters()
        vocabulary = self.a.get_vocab(False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(map(byte.get, token))
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the piece vocabulary has pieces over several words")
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(x) for x in of]) for of in (self.bytes_a, self.bytes_b))
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes, self.links, self.ends = array("q"), array("q"), array("q", [0])

    def encode(self, a_text: str, b_text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both vocabularies' ids, or None unless they spell exactly the texts. ``b_text`` begins with a space."""
        a = self.a.encode(a_text, add_special_tokens=False).ids
        b = self.b.encode(b_text[1:]) if b_text else []  # the vocabulary itself puts the space in front
        for text, ids, of in (a_text, a, self.bytes_a), (b_text, b, self.bytes_b):
            if b"".join([of[i] for i in ids]) != text.encode():
                return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def match(self, a: np.ndarray, b: np.ndarray, last: np.ndarray | None = None) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """Groups as text, where they end, and the linked pairs with the ends of their common bytes.

        The tokens begin and end together. Groups that end at a byte of ``last`` also end a line of the text.
        """
        end_a, end_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        # Every stretch between two neighbouring cuts lies in one token of each and is what the two share.
        shared = np.union1d(end_a, end_b)
        links = a[np.searchsorted(end_a, shared)] * len(self.size_b) + b[np.searchsorted(end_b, shared)]
        place = np.concatenate([2 * np.searchsorted(common, end_a), 2 * np.searchsorted(common, end_b) + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        mark = np.where(np.r_[place[1:] != place[:-1], True], 1 + place % 2, 0)  # the last token of A, or of B, in a group
        if last is not None:
            mark[mark == 2] += np.isin(common, last, assume_unique=True)
        text = [""] * (2 * len(order))
        text[::2] = map(str, np.concatenate([a, b])[order].tolist())
        text[1::2] = np.array([",", "|", ";", "\n"], object)[mark].tolist()
        return "".join(text[:-1]), common, links, shared

    def learn(self, words: list[str]) -> None:
        """Tokenize and align words, as one text as long as that is spelled exactly."""
        text = " " + " ".join(words)
        ids = self.encode(text, text)
        if ids is None and len(words) > 1:
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])
            return
        first, n = len(self.groups), len(words)
        self.index.update(zip(words, range(first, first + n), strict=True))
        if ids is None:
            self.groups.append("")
            self.sizes.extend((0, 0, 0))
            self.ends.append(len(self.links))
            return
        last = np.array([len(w.encode()) + 1 for w in words]).cumsum()
        groups, common, links, shared = self.match(*ids, last)
        ends = [np.searchsorted(x, last, "right") for x in (self.size_a[ids[0]].cumsum(), self.size_b[ids[1]].cumsum(), common)]
        self.groups.extend(groups.split("\n"))
        self.sizes.frombytes(np.diff(np.column_stack(ends), axis=0, prepend=0).astype(np.int64).tobytes())
        self.ends.frombytes((np.searchsorted(shared, last, "right") + len(self.links)).astype(np.int64).tobytes())
        self.links.frombytes(links.tobytes())

    def align(self, texts: list[str | None]) -> list[tuple[str, Counts]]:
        """Groups as text and counts of each whole text."""
        words = [WORD_BREAK.split(t) if t else [] for t in texts]
        new = set().union(*words).difference(self.index)
        if len(self.index) + len(new) > self.limit:
            self.clear()
            new = set().union(*words)
        # Words with white space at an end would not stay apart in a longer text.
        joined = [w for w in new if w.strip() == w != ""]
        for at in range(0, len(joined), 10_000):
            self.learn(joined[at : at + 10_000])
        for word in new.difference(joined):
            self.learn([word])
        sizes = np.frombuffer(self.sizes, np.int64).reshape(-1, 3) if self.sizes else np.zeros((0, 3), np.int64)
        links, ends = np.frombuffer(self.links, np.int64) if self.links else np.zeros(0, np.int64), np.frombuffer(self.ends, np.int64)
        out = []
        for text in words:
            known = [self.index[w] for w in text]
            kinds, times = np.unique(known, return_counts=True) if known else (np.zeros(0, np.int64),) * 2
            if not known or not sizes[kinds, 2].all():
                out.append(("", NOTHING))
                continue
            start, length = ends[kinds], ends[kinds + 1] - ends[kinds]
            places = np.arange(length.sum()) + np.repeat(start - length.cumsum() + length, length)
            pairs, times_linked = summed(links[places], np.repeat(times, length))
            totals = (times @ sizes[kinds]).tolist()
            out.append((";".join([self.groups[i] for i in known]), Counts(True, *totals, pairs, times_linked)))
        return out

    def fragment(self, a_text: str, b_text: str, lead: int) -> Fragment:
        """The fragment of a stretch that A cuts as ``a_text`` and B as ``b_text``, which begins ``lead`` bytes later."""
        ids = self.encode(a_text, b_text)
        if ids is None:
            return Fragment(False, [], [], [], [], "", NOTHING)
        a, b = ids
        # B's beginning is where an earlier token of B ends, perhaps together with one of A in this stretch.
        end_a, end_b = self.size_a[a].cumsum(), np.r_[0, self.size_b[b]].cumsum() + lead
        _, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        if not len(at_a):
            return Fragment(False, a.tolist(), b.tolist(), [], [], "", NOTHING._replace(valid=True))
        i, j, k, m = at_a[0] + 1, at_b[0], at_a[-1] + 1, at_b[-1]
        return Fragment(True, *(x.tolist() for x in (a[:i], b[:j], a[k:], b[m:])), *self.close(a[i:k], b[j:m]))

    def close(self, a, b) -> tuple[str, Counts]:
        """Groups as text and counts of tokens that begin and end together."""
        if not len(a):
            return "", NOTHING._replace(valid=True)
        groups, common, links, _ = self.match(np.asarray(a), np.asarray(b))
        return groups, Counts(True, len(a), len(b), len(common), *summed(links, np.ones(len(links), np.int64)))

    def join(self, fragments: list[Fragment]) -> Fragment:
        """Neighbouring fragments as one."""
        head, open_a, open_b, closed = None, [], [], []
        for f in fragments:
            open_a, open_b = [*open_a, *f.head_a], [*open_b, *f.head_b]
            if f.cut:
                if head is None:
                    head = open_a, open_b
                else:
                    closed.append(self.close(open_a, open_b))
                open_a, open_b = [*f.tail_a], [*f.tail_b]
            closed.append((f.groups, f.counts))
        counts = [c for _, c in closed]
        pairs, times = summed(np.concatenate([c.pairs for c in counts]), np.concatenate([c.times for c in counts]))
        total = Counts(all(c.valid for c in counts), *(sum(c[k] for c in counts) for k in (1, 2, 3)), pairs, times)
        groups = ";".join(g for g, _ in closed if g)
        if head is None:
            return Fragment(False, open_a, open_b, [], [], groups, total)
        return Fragment(True, *head, open_a, open_b, groups, total)

    def finish(self, fragment: Fragment) -> tuple[str, Counts]:
        """Groups and counts of a whole text, whose head is its first group."""
        start = Fragment(True, [], [], [], [], "", NOTHING._replace(valid=True))
        whole = self.join([start, fragment])
        return (whole.groups, whole.counts) if whole.counts.valid else ("", NOTHING)


@lru_cache(1)
def aligner(byte_model: bytes, piece_model: bytes) -> Aligner:
    """The aligner of two vocabulary files; a Python worker keeps it over tasks."""
    return Aligner(byte_model, piece_model)


def stretches(text: str, size: int) -> Iterator[tuple[str, str, int]]:
    """What each vocabulary tokenizes of each stretch of a space and ``text``, and how many bytes later B begins.

    A stretch is ``size`` characters long, moved on to the next place where the vocabulary surely cuts.
    """
    text = " " + text

    def cuts(rule: re.Pattern) -> list[int]:
        found = (rule.search(text, at) for at in range(size, len(text), size))
        return [0, *(m.start() if m else len(text) for m in found), len(text)]

    for (a, next_a), (b, next_b) in zip(pairwise(cuts(WHITE_BREAK)), pairwise(cuts(WORD_BREAK)), strict=True):
        yield text[a:next_a], text[b:next_b], len(text[a:b].encode())


def digest(aligned: list[tuple[str, Counts]]) -> pd.DataFrame:
    rows = [(hashlib.sha256(groups.encode()).hexdigest() if counts.valid else "", *counts) for groups, counts in aligned]
    return pd.DataFrame(rows, columns=ALIGNED.replace(",", "").split()[::2])


def align_documents(docs: DataFrame, stretch: int = 65_536, id_col: str = "doc_id", text_col: str = "text",
                    byte_vocabulary: str = "byte_bpe_50k.json", piece_vocabulary: str = "piece_bpe_32k.model",
                    folder: str | None = None) -> DataFrame:
    """Groups and links of every text: ``id, groups_sha256, valid, n_a, n_b, n_groups, pairs, times``.

    Texts of more than ``stretch`` characters are tokenized in stretches by several tasks.
    """
    spark, key = docs.sparkSession, free_name(docs, "id")
    models = [tokenizer_file(spark, name, folder) for name in (byte_vocabulary, piece_vocabulary)]
    rows = docs.select(F.col(id_col).alias(key), F.col(text_col).alias("text"))
    kind = rows.schema[key].dataType.simpleString()
    long = F.coalesce(F.length("text") > stretch, F.lit(False))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = aligner(*(m.value for m in models))
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.iloc[at : at + 200]
                out = digest(pair.align(list(some["text"])))
                out.insert(0, key, some[key].to_numpy())
                yield out

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, text in zip(batch["number"], batch["text"], strict=True):
                parts = pd.DataFrame(stretches(text, stretch), columns=["a_text", "b_text", "lead"])
                yield parts.assign(number=number, chunk=range(len(parts)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = aligner(*(m.value for m in models))
        for batch in batches:
            for at in range(0, len(batch), 20):
                parts = batch.iloc[at : at + 20]
                texts = zip(parts["a_text"], parts["b_text"], parts["lead"], strict=True)
                yield fragment_rows(parts["number"], parts["chunk"], [pair.fragment(*t) for t in texts])

    def join(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        fragments = [row_fragment(r) for r in parts.sort_values("chunk").itertuples(index=False)]
        return fragment_rows(*([k] for k in key), [aligner(*(m.value for m in models)).join(fragments)])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = aligner(*(m.value for m in models))
        for batch in batches:
            out = digest([pair.finish(row_fragment(r)) for r in batch.itertuples(index=False)])
            yield out.assign(number=batch["number"].to_numpy())

    short_texts = rows.where(~long).mapInPandas(align, f"`{key}` {kind}, {ALIGNED}")
    # Stored, so that the rows' numbers stay the same whichever task reads them again.
    numbered = stored(rows.where(long).withColumn("number", F.monotonically_increasing_id()))
    parts = stored(numbered.mapInPandas(cut, "number bigint, chunk bigint, a_text string, b_text string, lead bigint"))
    left = (parts.agg(F.max("chunk")).first()[0] or 0) + 1
    fragments = parts.repartition("number", "chunk").mapInPandas(measure, FRAGMENT)
    while left > 1:
        group = F.expr(f"chunk div {FAN_IN}")
        fragments, left = fragments.groupBy("number", group.alias("chunk")).applyInPandas(join, FRAGMENT), -(-left // FAN_IN)
    whole = fragments.mapInPandas(finish, ALIGNED + ", number bigint")
    long_texts = numbered.select(key, "number").join(whole, "number").drop("number")
    return short_texts.unionByName(long_texts).withColumnRenamed(key, id_col)


def fragment_rows(numbers, chunks, fragments: list[Fragment]) -> pd.DataFrame:
    rows = [(n, c, *f[:6], *f.counts) for n, c, f in zip(numbers, chunks, fragments, strict=True)]
    return pd.DataFrame(rows, columns=FRAGMENT.replace(",", "").split()[::2])


def row_fragment(row: tuple) -> Fragment:
    opened = (list(x) for x in (row.head_a, row.head_b, row.tail_a, row.tail_b))
    return Fragment(row.cut, *opened, row.groups, Counts(row.valid, row.n_a, row.n_b, row.n_groups, row.pairs, row.times))


def count_links(docs: DataFrame, block_bits: int = 12, **options) -> DataFrame:
    """How firmly the tokens of every text are linked, measured over the corpus.

    Two tokens are linked where their bytes overlap; the count of a pair of ids is the number of texts that
    link it. Returns ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: ``n_best`` links have
    the highest count of their A id, ``count_sum`` adds the counts of all links, and the hash is over the groups,
    written as ``a1,a2|b1;a3|b2,b3``. ``options`` are those of ``align_documents``.

    One row per input row, repeated rows included; ids may be null, other columns are not read, an empty table
    gives no rows. Null and empty texts, and those that a vocabulary does not spell exactly (it may replace
    characters), have no tokens: zeros and an empty hash.

    Texts meet the corpus-wide counts in blocks of ``2**block_bits`` rows, each with a table of just its own
    pairs. A pair that every text links is thus sent once per block, not once per text.
    """
    id_col = options.get("id_col", "doc_id")
    aligned = stored(align_documents(docs, **options).withColumn("block", F.shiftright(F.monotonically_increasing_id(), block_bits)))
    used = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("texts")))
    width = piece_count(docs, **options)
    counts = used.groupBy("pair").agg(F.sum("texts").alias("count")).withColumn("a", F.expr(f"pair div {width}"))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    rated = stored(counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("best")).alias("is_best")))
    known = used.select("block", "pair").join(rated, "pair")
    kind = aligned.schema[id_col].dataType.simpleString()
    out = [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def rate(texts: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("pair")
        pairs, values = table["pair"].to_numpy(), np.column_stack([np.ones(len(table), np.int64), table["is_best"], table["count"]])
        totals = np.array([t @ values[np.searchsorted(pairs, p)] if len(p) else np.zeros(3, np.int64)
                           for p, t in zip(texts["pairs"], texts["times"], strict=True)], np.int64).reshape(-1, 3)
        return texts.assign(n_links=totals[:, 0], n_best=totals[:, 1], count_sum=totals[:, 2])[out]

    return aligned.drop("valid").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        rate, f"`{id_col}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
              "groups_sha256 string")


def piece_count(docs: DataFrame, piece_vocabulary: str = "piece_bpe_32k.model", folder: str | None = None, **_) -> int:
    """Pieces of the B vocabulary, by which pairs of ids are numbered."""
    from sentencepiece import SentencePieceProcessor

    return len(SentencePieceProcessor(model_proto=tokenizer_file(docs.sparkSession, piece_vocabulary, folder).value))
