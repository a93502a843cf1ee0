"""Shared helpers: table access, hash folds, and a per-worker table of word measurements."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.session import run_dir

#: White space that separates words: space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to shared storage as Parquet, which packs repeated values, and read back."""
    path = f"{run_dir(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release_steps(spark: SparkSession) -> None:
    """Free the shuffle files and broadcasts of finished steps.

    Spark deletes them once the driver's JVM has collected their handles, which by itself may take half an
    hour. Jobs of many steps call this in between, so that disks hold only what later steps still read.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id, written as decimal text, leaves remainder ``fold``.

    A null id counts as the empty text, so every row has a fold.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None):
    """Broadcast bytes of a public tokenizer's file (a few MB at most, whatever the corpus).

    ``folder`` defaults to the environment variable TOKENIZER_DIR. Only the driver opens the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class _Index(dict):
    """Numbers words in order of first use and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def return_memory() -> None:
    """Give memory that this Python worker has freed back to the system.

    Workers wait for later tasks, and the C library and Arrow keep freed memory for them. On an executor
    that adds up beside the workers of the next step.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)


_kept: dict = {}


def release_kept() -> None:
    """Free the object that ``keep`` holds, if any."""
    if _kept:
        _kept.clear()
        return_memory()


def keep(make: Callable, *args):
    """``make(*args)``, the one large object that this Python worker keeps from task to task.

    Workers outlive a job. Asking for another object, or making a ``WordTable``, frees the one before.
    """
    key = (make, *args)
    if key not in _kept:
        release_kept()
        _kept[key] = make(*args)
    return _kept[key]


class WordTable:
    """Measures each distinct word once per Python worker.

    Natural text repeats its words, so per-word work (tokenizing, running a network) is looked up
    for most of them. ``measure`` maps a list of words, as UTF-8 bytes, to an array with one row
    per word. The table is emptied between texts once it holds ``limit`` words; that only costs
    time, as words are then measured again.
    """

    def __init__(self, measure: Callable[[list[bytes]], np.ndarray], limit: int = 800_000):
        release_kept()  # an earlier job's object would take memory beside this table
        self.measure, self.limit = measure, limit
        self.index, self.rows, self.used = _Index(), None, 0

    def __del__(self):
        self.index = self.rows = None
        return_memory()

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The row number in ``rows`` of each word; valid until the next call."""
        if len(self.index) > self.limit:
            self.index, self.used = _Index(), 0
        out = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if self.index.new:
            new, self.index.new = self.index.new, []
            self._append(self.measure(new))
        return out

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The measured row of each word."""
        numbers = self.numbers(words)
        return self.rows[numbers]

    def _append(self, rows: np.ndarray) -> None:
        end = self.used + len(rows)
        if self.rows is None or end > len(self.rows):
            grown = np.zeros((max(2 * end, 4096), *rows.shape[1:]), rows.dtype)
            if self.used:
                grown[: self.used] = self.rows[: self.used]
            self.rows = grown
        self.rows[self.used : end] = rows
        self.used = end


def sample_rows(df: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``rows`` ids of ``df``, picked by a hash of the id, as a table small enough to broadcast."""
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit("sample"))
    return F.broadcast(df.select(id_col).where(F.col(id_col).isNotNull()).orderBy(order, id_col).limit(rows))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents; the texts are not shuffled."""
    known = labels.select(id_col, F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit("sample"))
    picked = F.broadcast(known.orderBy(order, id_col).limit(rows))
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).join(picked, id_col).select("text", "label")
