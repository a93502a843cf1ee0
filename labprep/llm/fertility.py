"""Quality rules on how well public vocabularies fit a text.

Clean prose splits into few, varied tokens. Symbol spam, encoded data and broken encodings need
many tokens per character, fall back to single bytes, repeat the same few tokens, or use up tokens
on symbols. Each measure has a band per script, since vocabularies cover scripts unevenly.
"""

from __future__ import annotations

import base64
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import WordTable, free_name, tokenizer_file

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-"  # ordinary in prose; other ASCII marks count as symbols
WINDOW = 8  # words of a passage that counts as repeated

#: First and last code point of the letters that decide a text's script; the rest is "other".
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F)],
    "greek": [(0x370, 0x3FF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF)],
    "indic": [(0x900, 0xDFF)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
}


@dataclass(frozen=True)
class Band:
    """What a text may measure, with a floor of characters per token for each vocabulary."""

    min_chars_per_piece: float
    min_chars_per_byte_token: float
    max_byte_share: float
    min_entropy: float  # bits of the token distribution, relative to the most that many tokens can have
    max_symbol_share: float = 0.08  # of the tokens; clean prose has up to 0.02, words with symbols between or on them 0.09 and more


#: Scripts outside the vocabularies' main languages need more tokens and more single bytes.
BANDS = {
    "latin": Band(1.5, 1.5, 0.10, 0.63),
    "greek": Band(0.6, 0.5, 0.30, 0.50),
    "cyrillic": Band(0.9, 0.5, 0.30, 0.50),
    "hebrew": Band(0.5, 0.5, 0.50, 0.45),
    "arabic": Band(0.5, 0.5, 0.50, 0.45),
    "indic": Band(0.2, 0.2, 1.00, 0.40),
    "cjk": Band(0.3, 0.3, 1.00, 0.45),
    "other": Band(0.2, 0.2, 1.00, 0.40),
}

#: The word pattern of the byte-level vocabulary.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "script string, chars_per_token double, byte_share double, entropy double, "
            "chars_per_piece double, chars_per_byte_token double, symbol_share double")


class FertilityMeter:
    """Measures texts with a piece vocabulary (with byte fallback) and a byte-level one."""

    def __init__(self, piece_model: bytes, byte_ranks: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks.splitlines())}
        self.byte_level = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(len(self.pieces))])
        self.is_symbol = np.array([is_symbol(self.pieces.id_to_piece(i).replace("\u2581", " ")) for i in range(len(self.pieces))]) & ~self.is_byte
        self.words = WordTable(self.measure)
        self.tokens = np.zeros(1 << 16, np.int32)  # of the piece vocabulary, word after word
        self.used = 0

    def measure(self, words: list[bytes]) -> np.ndarray:
        """Per word: first token and number of tokens, byte-level tokens, script, letters, mixer."""
        if not self.words.used:
            self.used = 0
        texts = [w.decode() for w in words]
        encoded = self.pieces.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, encoded), np.int64, len(words))
        flat = np.fromiter((t for ids in encoded for t in ids), np.int32, int(counts.sum()))
        if self.used + len(flat) > len(self.tokens):
            self.tokens = np.concatenate([self.tokens[: self.used], np.zeros(2 * len(flat) + self.used, np.int32)])
        self.tokens[self.used : self.used + len(flat)] = flat
        starts = self.used + np.cumsum(counts) - counts
        self.used += len(flat)
        level = [len(self.byte_level.encode_ordinary(" " + t)) for t in texts]
        return np.column_stack([starts, counts, level, [script_of(t) for t in texts], [hash(w) | 1 for w in words]])

    def __call__(self, text: str | None) -> tuple:
        text = text or ""
        raw = text.encode()
        words = raw.split()
        lines = Counter(x for x in raw.split(b"\n") if x and not x.isspace())
        chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
        base = (len(words), chars, sum(raw.count(s) for s in SYMBOLS), sum(lines.values()) - len(lines))
        if not words:
            return *base, 0, "other", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0
        numbers = self.words.numbers(words)
        unique, times = np.unique(numbers, return_counts=True)
        starts, counts, level, script, _ = self.words.rows[unique].T
        scripts = np.bincount(script, times, minlength=len(SCRIPTS) + 1)
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        tokens = np.bincount(self.tokens[at], np.repeat(times, counts), minlength=len(self.is_byte))
        total = tokens.sum()
        seen = tokens[tokens > 0] / total
        entropy = -(seen * np.log2(seen)).sum() / max(1.0, np.log2(min(total, 1024)))
        per_piece, per_byte_token = float(chars / total), float(chars / (times * level).sum())
        return (*base, repeated_words(self.words.rows[numbers, 4]), [*SCRIPTS, "other"][int(scripts[:-1].argmax()) if scripts[:-1].any() else -1],
                (per_piece + per_byte_token) / 2, float(tokens[self.is_byte].sum() / total), float(entropy),
                per_piece, per_byte_token, float(tokens[self.is_symbol].sum() / total))


def is_symbol(piece: str) -> bool:
    """Whether a piece has symbols and no letter or digit; punctuation of any script is no symbol."""
    return not any(c.isalnum() for c in piece) and any(
        c not in PUNCTUATION if "!" <= c <= "~" else unicodedata.category(c)[0] == "S" for c in piece)


def script_of(word: str) -> int:
    """The place in SCRIPTS of the first letter that has one; else the place of "other"."""
    for c in word:
        if c.isalpha():
            for i, ranges in enumerate(SCRIPTS.values()):
                if any(first <= ord(c) <= last for first, last in ranges):
                    return i
    return len(SCRIPTS)


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words in windows that occur twice or more, given a 64-bit hash of each word."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    mixed = np.zeros(n, np.int64)
    for i in range(window):
        mixed = mixed * np.int64(6364136223846793005) + hashes[i : i + n]
        mixed ^= mixed >> 29
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    again = np.zeros(n + window, np.int64)
    starts = np.zeros(n, bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    again[:n] += starts
    again[window:] -= starts
    return int((np.cumsum(again) > 0).sum())


@lru_cache(1)
def fertility_meter(piece_model: bytes, byte_ranks: bytes) -> FertilityMeter:
    """The meter for two vocabulary files; a Python worker keeps it over tasks."""
    return FertilityMeter(piece_model, byte_ranks)


def apply_quality_rules(docs: DataFrame, bands: dict[str, Band] = BANDS, min_words: int = 20,
                        max_repeat_percent: int = 30, id_col: str = "doc_id", text_col: str = "text",
                        folder: str | None = None) -> DataFrame:
    """Word statistics, vocabulary measures and the verdict ``kept`` for every text.

    ``base_failed`` marks texts of few words or with many repeated passages; of the others, those
    outside their script's band go too. Null and empty texts have no words and fail. One row per
    input row, repeated ones included; ids may be null, other columns are not read, an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    pieces = tokenizer_file(spark, "piece_bpe_32k.model", folder)
    ranks = tokenizer_file(spark, "byte_bpe_50k.tiktoken", folder)
    names = [field.split()[0] for field in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        meter = fertility_meter(pieces.value, ranks.value)
        for texts in batches:
            yield pd.DataFrame([meter(t) for t in texts], columns=names).astype({"script": object})

    measured = docs.select(F.col(id_col), measure(F.col(text_col)).alias(free_name(docs, "measures")))
    measured = measured.select(id_col, f"{measured.columns[1]}.*")
    outside = F.lit(False)
    for script, band in bands.items():
        outside |= (F.col("script") == script) & (
            (F.col("chars_per_piece") < band.min_chars_per_piece) | (F.col("chars_per_byte_token") < band.min_chars_per_byte_token)
            | (F.col("byte_share") > band.max_byte_share) | (F.col("entropy") < band.min_entropy)
            | (F.col("symbol_share") > band.max_symbol_share))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~outside))
