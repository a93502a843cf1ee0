"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Documents become token ids with an end mark; those longer than a sequence are cut. A piece goes to
the open sequence (or a new one) that leaves the smallest sum, over all gap sizes, of the squared
number of open sequences with that gap. This keeps gaps of many sizes at hand, so later pieces
find one that fits exactly.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import free_name, keep, tokenizer_file
from labprep.session import materialize

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


#: Marks at the end of a word, after a letter or digit: the vocabulary never joins the two.
FINAL_STOP, FINAL_COMMA = (re.compile(mark + rb"(?=[ \n])(?<=[a-z0-9]" + mark + rb")") for mark in (rb"\.", b","))


class WordTokens:
    """Token ids of texts under a vocabulary that ignores case and whose tokens never span white space.

    Each distinct word is tokenized once per worker. The table is emptied once it holds ``limit`` words, which
    only costs time.
    """

    def __init__(self, model: bytes, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(model.decode()), limit
        self.known: dict[bytes, bytes] = {}
        self.mark = np.frombuffer(self.encode(["\0"])[0], np.uint32)[-1:]

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words, known = self.words((text or "").encode()), self.known
        found = list(map(known.get, words))
        if None in found:
            at = [i for i, ids in enumerate(found) if ids is None]
            if len(known) > self.limit:
                known.clear()
            self.learn(list({words[i] for i in at}))
            for i in at:
                found[i] = known[words[i]]
        return b"".join(found)

    @staticmethod
    def words(raw: bytes) -> list[bytes]:
        if b"<|" not in raw:  # the beginning of special tokens, which must stay as they are
            # Fewer distinct words: in lower case (only A-Z, where all rules agree), and apart from their marks.
            raw = FINAL_COMMA.sub(b" ,", FINAL_STOP.sub(b" .", raw.lower()))
        return raw.split()

    def learn(self, words: list[bytes]) -> None:
        for i in range(0, len(words), 10_000):
            some = words[i : i + 10_000]
            self.known.update(zip(some, self.encoded(some), strict=True))

    def encoded(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. One call encodes all of them, with a zero character between words as a mark."""
        ids = self.encode([b" \0 ".join([*words, b""]).decode()])[0]
        ends = np.flatnonzero(np.frombuffer(ids, np.uint32) == self.mark) * 4
        if len(ends) != len(words):  # a word holds the mark itself
            return self.encode([w.decode() for w in words])
        return [ids[start:end] for start, end in zip([0, *(ends + 4).tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def token_pieces(spark, text: Column, length: int = 2048, end_id: int = 0,
                 vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> Column:
    """The pieces of at most ``length`` tokens of each text: place, size and CRC-32 of the ids.

    A null text is an empty one; it has one piece that holds the end mark only.
    """
    model = tokenizer_file(spark, vocabulary, folder)
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf(PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = keep(WordTokens, model.value)
        for texts in batches:
            out = []
            for t in texts:
                ids = tokens.ids(t) + end
                out.append([{"piece": k, "start": k * length, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                            for k, at in enumerate(range(0, len(ids), 4 * length))
                            if (part := ids[at : at + 4 * length])])
            yield pd.Series(out)

    return cut(text)


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, placed in the given order; sizes are from 1 to ``capacity``."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by fill
    counts = np.zeros(capacity + 1, np.int64)  # of open bins by fill
    bins, offsets, made = np.empty(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for k, size in enumerate(sizes.tolist()):
        fill = 0
        if size < capacity:
            # Half the change of the sum when a bin goes from fill f to f + size. Full bins and
            # empty ones are not open, so leaving or reaching those costs nothing.
            now = counts[: capacity - size + 1]
            change = counts[size:] - now + 1.0
            change[-1] -= 0.5
            change[0] = counts[size] + 0.5
            change[1:][now[1:] == 0] = np.inf
            fill = len(change) - 1 - int(change[::-1].argmin())  # of equal ones, the fullest bin
        if fill:
            at = open_bins[fill].pop()
            counts[fill] -= 1
        else:
            at, made = made, made + 1
        bins[k], offsets[k] = at, fill
        if fill + size < capacity:
            open_bins[fill + size].append(at)
            counts[fill + size] += 1
    return bins, offsets


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 0, block_rows: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Every document's pieces with the sequence and offset where each one lies.

    Pieces are dealt evenly at random into blocks of about ``block_rows``, and each block is
    packed on its own, so no task holds more than a block whatever the corpus size; a block leaves
    a few sequences part empty. Null texts are empty documents, repeated rows are packed each,
    ids may be null or repeated, other columns are not read, an empty table gives no rows.
    """
    pieces = materialize(docs.select(
        F.col(id_col), F.explode(token_pieces(docs.sparkSession, F.col(text_col), length, end_id, folder=folder)).alias("p"),
    ).select(id_col, "p.*"))
    blocks = max(1, math.ceil(pieces.count() / block_rows))
    block = free_name(pieces, "block")
    # The pieces are stored, so a repeated task numbers its rows as before.
    dealt = pieces.withColumn(block, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    columns = pieces.columns

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids_crc32", columns[0], "piece"], ascending=[False, True, True, True])
        bins, offsets = sum_of_squares(rows["length"].to_numpy(), length)
        return rows[columns].assign(sequence_id=bins * blocks + key[0], offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy(block).applyInPandas(pack, f"{schema}, sequence_id bigint, offset bigint")
