"""Similarity join of word-shingle sets with partition-and-enumerate signatures.

Sets of similar size share a band. In a band, two linked sets differ in at most ``k`` shingles. The
hash domain is cut into ranges so that, by the pigeonhole principle, linked sets differ at most once
in some range; each range has two halves, and a signature covers one of them. So linked sets share
a signature. Empty halves have none; ``SPARE`` further ranges make up for them.

Equal sets become one node first. In each signature's bucket all nodes are compared with two of
them. Where nodes of a bucket remain in different components, all of those are compared: in small
buckets pair by pair. Nodes of larger buckets share many of them, so they are first gathered into
groups, without the nodes that hold too much of their own to link, and each group is compared once,
in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labprep.llm.text import WordTable, release_steps
from labprep.session import materialize, run_dir

BAND_WIDTH = 1.5
SPARE = 2
SMALL_BUCKET = 50
#: Parts in which signatures, and the nodes on each side of the pairs to verify, are moved. More parts need less
#: disk, but every step takes memory of the driver.
SIGNATURE_PARTS = NODE_PARTS = 2
#: Most nodes and bytes of shingles in a block; two blocks are compared in one step.
BLOCK_NODES, BLOCK_BYTES = 1000, 8_000_000
A, B, C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * B
    return (x ^ (x >> np.uint64(29))) * A


class Shingles:
    """The sorted hashes of a text's distinct word shingles."""

    def __init__(self, size: int):
        self.size = size
        self.words = WordTable(lambda ws: np.array([xxhash.xxh3_64_intdigest(w) for w in ws], np.uint64), limit=150_000)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # of bytes, so only A-Z change
        if not words:
            return np.zeros(0, np.uint64)
        hashes = self.words.look_up(words)
        n = max(1, len(words) - self.size + 1)
        out = np.full(n, min(len(words), self.size), np.uint64)
        for i in range(min(len(words), self.size)):
            out = mix(out * C + hashes[i : i + n])
        return np.unique(out ^ (out >> np.uint64(31)))


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The signatures of a set for its own band and, near the upper end, for the next one.

    The number is how many of them a linked set has at least: each differing shingle changes one at most.
    """
    size = len(shingles)
    band = int(np.log(size) / np.log(BAND_WIDTH) + 1e-9)
    out, least = [], []
    for b in (band, band + 1):
        first, end = BAND_WIDTH**b, BAND_WIDTH ** (b + 1)
        if b > band and 100 * (size + 1) < percent * first:
            continue
        most = int(2 * end * (100 - percent) / (100 + percent) + 1e-6)  # differing shingles of a linked pair
        parts = 2 * (most // 2 + 1 + SPARE) if most else 1
        edges = (np.arange(parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
        at = np.append(np.searchsorted(shingles, edges), size)
        place = mix(np.arange(parts, dtype=np.uint64) + np.uint64(b * int(A) % 2**64))
        out.append(mix(mix(np.diff(sums[at])) * C + place)[np.diff(at) > 0])
        least.append(len(out[-1]) - min(most, size * (100 - percent) // percent))
    return np.concatenate(out).view(np.int64), min(least)


def describe(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, ``row`` (a hash of id and text), set size, ``node`` (a hash of the set), signatures and how many
    of them a linked set has at ``least``."""

    @F.pandas_udf("n_shingles bigint, node bigint, signatures array<bigint>, least bigint")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(size)
        for texts in batches:
            rows = []
            for text in texts:
                s = shingles(text)
                node = xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None
                rows.append((len(s), node, *(signatures(s, percent) if len(s) else ([], 0))))
            yield pd.DataFrame(rows, columns=["n_shingles", "node", "signatures", "least"]).astype({"node": "Int64"})

    row = F.xxhash64(id_col, text_col).alias("row")
    return docs.select(F.col(id_col).alias("id"), row, measure(F.col(text_col)).alias("m")).select("id", "row", "m.*")


def merged(df: DataFrame) -> DataFrame:
    """``df`` for a sort-merge join. Both sides grow with the corpus, and a broadcast of each small step would
    pass through the driver."""
    return df.hint("merge")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, from links ``a``, ``b``.

    Each round takes the smallest component among a node and its neighbours, and then that component's own.
    """
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                          F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("e"))
    edges = materialize(both.select("e.*").distinct())  # a node is its own neighbour too
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    while True:
        own = F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("old")
        near = edges.join(merged(labels), edges["b"] == labels["node"]).groupBy("a").agg(own, F.min("component").alias("c"))
        jump = labels.select(F.col("node").alias("c"), F.col("component").alias("further"))
        new = materialize(near.join(merged(jump), "c").select(F.col("a").alias("node"), "old", F.least("c", "further").alias("component")))
        labels = new.select("node", "component")
        release_steps(links.sparkSession)
        if new.where("old != component").isEmpty():
            return labels


def plausible(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that share as many signatures as linked sets do.

    ``held`` has the shared ``signatures`` of each node and ``least``. Most pairs share a passage only, and signatures
    are far smaller than sets.
    """
    left, right = held.select("node", "signatures", "least").toDF("a", "x", "m"), held.select("node", "signatures", "least").toDF("b", "y", "n")
    both = pairs.join(merged(left), "a").join(merged(right), "b")
    return both.where(F.size(F.array_intersect("x", "y")) >= F.greatest("m", "n")).select("a", "b")


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets overlap enough.

    Joining sets to pairs moves each set several times. So a part of the nodes is paired with a part of them at a
    time, and disks hold the moved sets of two such parts only.
    """

    @F.pandas_udf("boolean")
    def linked(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for p, q in zip(x, y, strict=True):
            p, q = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
            both = len(np.intersect1d(p, q, assume_unique=True))
            out.append(100 * both >= percent * (len(p) + len(q) - both))
        return pd.Series(out, dtype=bool)

    def some(df: DataFrame, node: str, i: int) -> DataFrame:
        return df.where(F.pmod(F.xxhash64(node), F.lit(NODE_PARTS)) == i)

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    parts = []
    for i, j in product(range(NODE_PARTS), repeat=2):
        part = some(some(pairs, "a", i), "b", j).join(merged(some(left, "a", i)), "a").join(merged(some(right, "b", j)), "b")
        parts.append(materialize(part.where(linked("x", "y")).select("a", "b")))
        del part
        release_steps(sets.sparkSession)
    return reduce(DataFrame.union, parts)


def joining_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``a``, ``b`` between the components of ``rows``, enough to join all that are linked."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    nodes, sizes = rows["node"].to_numpy(), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[value] > 1
    owner, value = owner[shared], (np.cumsum(times > 1) - 1)[value[shared]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    both, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    for first in range(0, int((times > 1).sum()), width):
        low, high = np.searchsorted(value, [first, first + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[low:high], value[low:high] - first] = 1
        both += held @ held.T
    _, component = np.unique(rows["component"].to_numpy(), return_inverse=True)
    out = []
    for i, common in enumerate(both):
        near = np.flatnonzero(100.0 * common >= percent * (sizes[i] + sizes - common.astype(np.float64)))
        near = near[component[near] != component[i]]
        if len(near):
            others, at = np.unique(component[near], return_index=True)
            out += [(nodes[i], nodes[j]) for j in near[at]]
            component[np.isin(component, others)] = component[i]
    return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)


def links_in_large_buckets(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the components of ``rest``: ``signature``, ``node``, ``component``."""

    @F.pandas_udf("array<bigint>")
    def values(shingles: pd.Series) -> pd.Series:
        return shingles.map(lambda s: np.frombuffer(s, np.int64))

    members = materialize(rest.select("node", "component").distinct().join(merged(sets), "node"))
    # A set can only link if others hold most of it.
    own = members.select("node", F.explode(values("shingles")).alias("value")).groupBy("value").agg(
        F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    size = F.octet_length("shingles") / 8
    members = materialize(members.join(merged(own), "node", "left").where(
        100 * (size - F.coalesce("own", F.lit(0))) >= percent * size).drop("own"))
    release_steps(rest.sparkSession)

    near = rest.join(merged(members.select("node")), "node", "left_semi")
    firsts = near.groupBy("signature").agg(F.min("node").alias("a"))
    groups = components(near.join(merged(firsts), "signature").select("a", F.col("node").alias("b")).where("a != b").distinct())
    members = members.join(merged(groups.select("node", F.col("component").alias("group"))), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum(F.octet_length("shingles")) / BLOCK_BYTES))
    members = members.join(members.groupBy("group").agg(blocks.alias("blocks")), "group")
    block = F.pmod("node", "blocks")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != block) | (F.col("blocks") == 1)))
    members = members.select("group", "node", "component", "shingles", block.alias("block"), other.alias("other"))
    return members.groupBy("group", F.least("block", "other"), F.greatest("block", "other")).applyInPandas(
        lambda _, rows: joining_links(rows, percent), "a bigint, b bigint")


def shared_signatures(measured: DataFrame) -> DataFrame:
    """Signatures that several nodes have: ``signature``, ``node`` and the ``first`` and ``last`` of its nodes.

    Most signatures belong to one node only, but all must move to find the others. So a part of them moves at a
    time, and disks hold the moved signatures of one such part only.
    """
    bucket, path = Window.partitionBy("signature"), run_dir(measured.sparkSession, "signatures")
    for i in range(SIGNATURE_PARTS):
        part = F.filter("signatures", lambda s: F.pmod(s, F.lit(SIGNATURE_PARTS)) == i)
        nodes = measured.where("node is not null").groupBy("node").agg(F.first(part).alias("signatures"))
        entries = nodes.select("node", F.explode("signatures").alias("signature"))
        shared = entries.select("signature", "node", F.min("node").over(bucket).alias("first"),
                                F.max("node").over(bucket).alias("last")).where("first != last")
        shared.write.parquet(f"{path}/part={i}")
        del nodes, entries, shared
        release_steps(measured.sparkSession)
    return measured.sparkSession.read.parquet(path).drop("part")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two texts link when their sets' intersection is at least ``percent`` of their union. Null and
    empty texts have no shingles and link with nothing; repeated rows stay and link; rows with a null
    id link but give no component its name; ids may repeat, also with different texts; other columns are not
    read; an empty table gives no rows. Overlaps are counted on 64-bit hashes of the shingles.
    """
    measured = materialize(describe(docs, size, percent, id_col, text_col))
    described, buckets = materialize(measured.drop("signatures")), shared_signatures(measured)
    del measured  # most signatures belong to one node only; their copy can go
    stars = buckets.select("node", F.explode(F.array("first", "last")).alias("other")).where("node != other")
    pairs = materialize(stars.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())

    @F.pandas_udf("binary")
    def shingle_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingles = Shingles(size)
        for texts in batches:
            yield pd.Series([shingles(t).tobytes() for t in texts])

    release_steps(docs.sparkSession)
    # One text of each node; its row is known by a hash, as ids may be null or repeated.
    wanted = buckets.select("node").distinct().join(described.groupBy("node").agg(F.min("row").alias("row")).hint("merge"), "node")
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    sets = materialize(wanted.join(merged(texts), "row").dropDuplicates(["row"]).select("node", shingle_bytes("text").alias("shingles")))
    release_steps(docs.sparkSession)
    least = described.where("node is not null").groupBy("node").agg(F.min("least").alias("least"))
    held = materialize(buckets.groupBy("node").agg(F.collect_list("signature").alias("signatures")).join(merged(least), "node"))
    links = verify(materialize(plausible(pairs, held)), sets, percent)
    found = components(links)

    # Buckets that still hold several components: compare across those.
    named = buckets.join(merged(found), "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    ends = F.struct("component", "node")
    split = named.groupBy("signature").agg(F.min(ends).alias("x"), F.max(ends).alias("y"), F.count("*").alias("n"))
    rest = materialize(named.join(merged(split.where("x.component != y.component")), "signature"))
    release_steps(docs.sparkSession)
    small = rest.where(F.col("n") <= SMALL_BUCKET)
    other = small.select("signature", F.struct("component", "node").alias("other"))
    across = small.join(merged(other), "signature").where("component != other.component").select(
        F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()
    across = materialize(plausible(across.join(merged(pairs), ["a", "b"], "left_anti"), held))
    # Few nodes are left to compare, so the others' sets are not moved again for every part.
    ends = across.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    more = verify(across, materialize(sets.join(merged(ends), "node", "left_semi")), percent)
    large = rest.where(F.col("n") > SMALL_BUCKET).select("signature", "node", "component")
    if not large.isEmpty():
        more = materialize(more.union(links_in_large_buckets(large, sets, percent)))
        release_steps(docs.sparkSession)
    if not more.isEmpty():
        # Only the components that the new links join are named anew.
        ends = found.select(F.col("node").alias("a"), F.col("component").alias("x"))
        joined = more.join(merged(ends), "a", "left").join(merged(ends.toDF("b", "y")), "b", "left")
        renamed = components(joined.select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b")))
        known = found.join(merged(renamed.toDF("component", "new")), "component", "left").select("node", F.coalesce("new", "component").alias("component"))
        found = materialize(known.union(renamed.join(merged(found), "node", "left_anti")))
        release_steps(docs.sparkSession)

    named = described.join(merged(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Stored, so that Spark can split the join at a component that holds many rows.
    smallest = materialize(named.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest")))
    return named.join(merged(smallest), "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id"))
