"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the beginning of a path and holds for that host and all its subdomains. A
host written from its last label to its first, with a dot after each (``com.example.www.``), begins
with the same writing of every host above it, so in sorted order all URLs under a rule's host form
one interval. Rules and URLs are cut into ranges of that order; each task sweeps one range and keeps
the rules whose intervals are open on a stack, the innermost host on top.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import free_name

#: After ``://``: the host up to ``/``, ``?`` or ``#``, then the path up to ``?`` or ``#``.
URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and for texts without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, URL_PATTERN, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path as written; empty for null and for texts without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class OpenRules:
    """The stack of hosts whose rules hold at one place of the sorted order."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, tuple]]] = []

    def move_to(self, place: str) -> None:
        """Close the hosts that ``place`` does not lie under."""
        while self.stack and not place.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        self.move_to(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        paths = self.stack[-1][1]
        # Sorted as wanted: the longest rule, then the longest host, then "block" before "allow".
        rule = (len(host) + len(path), len(host), verdict, host + path)
        paths[path] = max(paths.get(path, rule), rule)

    def lookup(self) -> list[tuple[int, dict[str, tuple]]]:
        """The open rules by path, grouped by the length of the path."""
        by_length: dict[int, dict[str, tuple]] = {}
        for _, paths in self.stack:
            for path, rule in paths.items():
                same = by_length.setdefault(len(path), {})
                same[path] = max(same.get(path, rule), rule)
        return list(by_length.items())


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge the URLs of sorted ranges; a row with a ``verdict`` is a rule, any other one a URL."""
    part, rules, last_host, found = None, OpenRules(), None, []
    for rows in batches:
        texts, verdicts, keep = [], [], []
        for i, row in enumerate(rows[["part", "place", "host", "path", "verdict"]].itertuples(index=False, name=None)):
            at, place, host, path, verdict = row
            if at != part:
                part, rules, last_host = at, OpenRules(), None
            if isinstance(verdict, str):
                rules.add(place, host, path, verdict)
                last_host = None
                continue
            if host != last_host:  # neighbours mostly share their host, and with it the open rules
                rules.move_to(place)
                last_host, found = host, rules.lookup()
            best = max((same[path[:n]] for n, same in found if path[:n] in same), default=None)
            keep.append(i)
            texts.append(best and best[3])
            verdicts.append(best and best[2])
        out = rows.iloc[keep].drop(columns=["part", "place"])
        yield out.assign(rule=pd.Series(texts, out.index, object), verdict=pd.Series(verdicts, out.index, object))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", sample: int = 10_000,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL: ``id, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). Of the rules that fit, the one
    with the most characters in host and path decides, of equally long ones that with the longer host,
    of equal ones ``block``. Without a fitting rule the verdict is ``default`` and ``rule`` is null. A rule
    without host or verdict fits nothing, one without path fits every path.

    One row per input row, repeated rows included; ids may be null. A null URL and one without ``://``
    have an empty host and path. Other columns are not read. The ranges are cut at places taken from at
    most ``sample`` URLs, which sets only how evenly the work is dealt out: equal URLs may lie in several
    ranges, and a rule goes to each range that its interval meets.
    """
    spark, key = pages.sparkSession, free_name(pages, "id")
    urls = pages.select(F.col(id_col).alias(key), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    # The row's number spreads equal URLs. It has no dot, so no rule's key continues into it.
    number = F.hex(F.xxhash64(F.monotonically_increasing_id()))
    urls = urls.withColumn("place", F.concat(host_key(F.col("host")), "path", number))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    picked = urls.select(F.substring("place", 1, 500).alias("place")).orderBy(F.xxhash64("place")).limit(sample)
    places = sorted(r.place for r in picked.collect())
    cuts = sorted({places[len(places) * i // parts] for i in range(1, parts)}) if places else []

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, p) for p in place], dtype="int32")

    usable = rules.select(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict") \
        .where((F.col("host") != "") & F.col("verdict").isNotNull()).withColumn("place", host_key(F.col("host")))
    first, last = range_of("place"), range_of(F.concat("place", F.lit("\U0010ffff")))
    spread = usable.select(F.lit(None).cast(pages.schema[id_col].dataType).alias(key), "host", "path", "place", "verdict",
                           F.explode(F.sequence(first, last)).alias("part"))
    both = urls.withColumn("verdict", F.lit(None).cast("string")).withColumn("part", range_of("place")).unionByName(spread)
    ranges = both.repartitionByRange(len(cuts) + 1, "part").sortWithinPartitions("part", "place")
    judged = ranges.mapInPandas(sweep, f"`{key}` {pages.schema[id_col].dataType.simpleString()}, host string, path string, "
                                       "verdict string, rule string")
    return judged.select(F.col(key).alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
