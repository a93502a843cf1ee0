"""Token counts by byte-pair merging, without building the tokens.

A text starts as one symbol per character. The adjacent pair whose union is the best-scored
vocabulary piece merges first, the leftmost one among equals, until no pair forms a piece. Each
merge removes one symbol, so the count is the initial symbols minus the merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import tokenizer_file

SPACE = "▁"  # how vocabulary pieces write a space


class MergeCounter:
    """Counts the tokens of texts under a byte-pair vocabulary with byte fallback.

    ``scores`` maps each piece to its merge score. A character outside the vocabulary never
    merges and counts as one token per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float], limit: int = 1_000_000):
        self.ranks = {piece: -score for piece, score in scores.items()}
        self.limit = limit
        self.known: dict[str, int] = {}
        # No merge crosses a place that no piece spans, so texts fall apart there: before a space
        # after other text, around line ends, and often before the mark that ends a word. Should
        # the vocabulary have pieces over several words, texts stay whole.
        self.spanned = {a + b for piece in scores for a, b in pairwise(piece)}
        over_words = any(b == SPACE != a for a, b in self.spanned)
        line_end = any("\n" in piece for piece in scores)
        self.parts = re.compile(r"(?s).+" if over_words or line_end
                                else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall

    def count(self, text: str | None) -> int:
        """Tokens of ``text``, to which the vocabulary puts one space in front; 0 if empty or null."""
        if not text:
            return 0
        known, total = self.known, 0
        for part in self.parts(SPACE + text.replace(" ", SPACE)):
            n = known.get(part)
            total += self.learn(part) if n is None else n
        return total

    def learn(self, part: str) -> int:
        if len(part) > 40:
            return self.merge(part)
        if len(part) > 1 and part[-2:] not in self.spanned:
            n = sum(self.known.get(p) or self.learn(p) for p in (part[:-1], part[-1]))
        else:
            n = self.merge(part)
        if len(self.known) >= self.limit:
            self.known.clear()
        self.known[part] = n
        return n

    def merge(self, part: str) -> int:
        ranks = self.ranks
        symbols = list(part)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        end = len(symbols)
        count = sum(1 if s in ranks else len(s.encode()) for s in symbols)
        heap = [(ranks[pair], i, pair) for i in range(end - 1) if (pair := symbols[i] + symbols[i + 1]) in ranks]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            right = after[i]
            if not symbols[i] or right == end or symbols[i] + symbols[right] != pair:
                continue  # one of the two has merged with another neighbour since
            symbols[i], symbols[right] = pair, ""
            count -= 1
            after[i] = following = after[right]
            if following < end:
                before[following] = i
                if (new := pair + symbols[following]) in ranks:
                    heappush(heap, (ranks[new], i, new))
            if (previous := before[i]) >= 0 and (new := symbols[previous] + pair) in ranks:
                heappush(heap, (ranks[new], previous, new))
        return count


@lru_cache(1)
def merge_counter(model: bytes) -> MergeCounter:
    """The counter for a vocabulary file; a Python worker keeps it, and the parts it knows, over tasks."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    mergeable = (i for i in range(len(sp)) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)))
    return MergeCounter({sp.id_to_piece(i): sp.get_score(i) for i in mergeable})


def token_count(spark, text: Column, vocabulary: str = "piece_bpe_32k.model", folder: str | None = None) -> Column:
    """The number of tokens of ``text`` as bigint; 0 for null and empty texts."""
    model = tokenizer_file(spark, vocabulary, folder)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = merge_counter(model.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, max_tokens: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                 folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``max_tokens``.

    One row per input row, repeated rows included. Null texts count as empty, null ids stay null,
    other columns are not read. An empty table gives an empty result.
    """
    text = F.col(text_col)
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(docs.sparkSession, text, folder=folder).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)
