"""Finds benchmark questions in texts, also those whose numbers, units or names were changed.

Texts become templates: numbers (with a unit after them) and names inside sentences are typed
placeholders, letter case and punctuation are gone. Windows of template words are joined by hash
with those of the benchmark. Where a text holds most windows of an item, the words behind the
placeholders inside those windows are compared: in a re-parameterised question every value of the
item stands for one value throughout, while mere look-alikes mix them. Words may be missing or
added between windows, so each window is compared at its own place in the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labprep.session import materialize

#: Units that belong to the number before them.
UNITS = ("mm cm m km inch inches ft feet mile miles mg g kg lb pounds ml l litres liters s sec seconds min minutes "
         "h hours days weeks months years percent dollars euros cents degrees").split()

#: Benchmark windows that one broadcast holds, about 20 MB; larger benchmarks are joined in blocks.
BLOCK_WINDOWS = 500_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def marked_text(text: Column) -> Column:
    """Lower-case words with one space between; names inside sentences start with ``@``.

    A name is a capitalised word after a lower-case letter, digit or comma and a space.
    """
    out = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[\p{Ll}\p{N},]\x20)(?=\p{Lu}\p{Ll})", "@")
    out = F.regexp_replace(F.lower(out), r"(?<=[0-9])[.,](?=[0-9])", "")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}@]+", " "))
    return F.regexp_replace(out, r"(?<![^\x20])([0-9][^\x20]*+)\x20(" + "|".join(UNITS) + r")(?![^\x20])", "$1_$2")


def template(marked: Column) -> Column:
    """Marked text with placeholders for numbers and names; as many words as before."""
    return F.regexp_replace(F.regexp_replace(marked, r"(?<![^\x20])[0-9][^\x20]*+", "#"), r"@[^\x20]*+", "@")


def window_hashes(text: Column, size: int) -> Column:
    """A hash of each run of ``size`` template words; none where there are fewer."""
    words = F.transform(F.split(template(marked_text(text)), " "), lambda w: F.xxhash64(w))
    return bind(words, lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size)))))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, size: int = 8, share: float = 0.5,
                         id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``share`` of its windows and ``reworded``.

    Items need at least ``size`` words. Null and empty texts hold nothing; repeated rows count once;
    rows with a null id cannot be named and give no result; other columns are not read; an empty
    table on either side gives no rows.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text")).where("item is not null")
    # An item inside a text may follow a lower-case word, which makes its first word look like a name.
    variants = F.array(F.col("item_text"), F.concat(F.lit("x "), F.col("item_text")))
    windows = items.select("item", F.posexplode(variants).alias("shift", "variant")).select(
        "item", "shift", F.posexplode(window_hashes(F.col("variant"), size)).alias("at", "window"))
    windows = materialize(windows.select("item", (F.col("at") - F.col("shift")).alias("at"), "window").where("at >= 0").distinct())
    sizes = windows.groupBy("item").agg(F.count_distinct("at").alias("windows"))

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    runs = texts.select("doc", F.posexplode(window_hashes(F.col("text"), size)).alias("place", "window"))
    blocks = max(1, math.ceil(windows.count() / BLOCK_WINDOWS))
    hits = reduce(DataFrame.union, [
        runs.join(F.broadcast(windows.where(F.pmod("window", F.lit(blocks)) == b)), "window") for b in range(blocks)])
    aligned = hits.groupBy("doc", "item", (F.col("place") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("found"))
    # Windows of one passage start the item at about the same place, whatever was added or left out between them.
    passage = Window.partitionBy("doc", "item").orderBy("start").rangeBetween(-size, size)
    parts = aligned.select("doc", "item", "start", F.collect_list(F.struct("start", "found")).over(passage).alias("parts")).join(sizes, "item")
    parts = parts.withColumn("share", F.size(F.array_distinct(F.flatten("parts.found"))) / F.col("windows"))
    parts = materialize(parts.where(F.col("share") >= share).drop("windows"))

    nearest = F.array_sort(F.transform("parts", lambda p: F.struct(
        F.abs(p["start"] - F.col("start")).alias("shift"), p["start"].alias("start"), p["found"].alias("found"))))
    asked = F.filter(F.transform(F.split(marked_text(F.col("item_text")), " "), lambda word, at: F.struct(
        word.alias("asked"), at.alias("at"))), lambda slot: slot["asked"].rlike("^[0-9@]"))

    def given(slot: Column, words: Column, parts: Column) -> Column:
        """The text's word at a slot, by the nearest part with a window around it; null without one."""
        around = F.filter(parts, lambda p: F.exists(p["found"], lambda at: slot["at"].between(at, at + size - 1)))
        return F.get(words, F.get(around, F.lit(0))["start"] + slot["at"])

    slots = bind(F.split(marked_text(F.col("text")), " "), lambda words: bind(nearest, lambda parts: F.transform(
        asked, lambda slot: F.struct(slot["asked"].alias("asked"), given(slot, words, parts).alias("given")))))
    there = parts.join(texts, "doc").join(items, "item").select(
        "doc", "item", "share", F.filter(slots, lambda p: p["given"].isNotNull()).alias("slots"))
    consistent = F.size(F.array_distinct("slots")) == F.size(F.array_distinct("slots.asked"))
    verbatim = ~F.exists("slots", lambda p: p["asked"] != p["given"])
    best = there.where(consistent).groupBy("doc", "item").agg(F.max(F.struct("share", verbatim.alias("verbatim"))).alias("best"))
    return best.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.share", (~F.col("best.verbatim")).alias("reworded"))
