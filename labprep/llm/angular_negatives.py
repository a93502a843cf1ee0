"""Hard negatives by angular filtering: near vectors of another label, a little less alike than a positive.

Every vector stores its angles to a few reference directions. By the triangle inequality on the sphere,
two such lists bound the angle between their vectors, and with the vectors' lengths the score. Vectors
with alike angles lie next to each other in windows, and an anchor's exact integer scores are computed
only for windows whose bounds meet the scores it looks for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labprep.llm.text import stored
from labprep.operators.dedup import first_by_key

#: Widens the bounds for rounding: radians per angle, and a share of the largest possible score.
ANGLE_SLACK, SCORE_SLACK = 1e-5, 1e-6
#: Scores of vectors below this length fit a 64-bit integer with room for percentages.
MAX_LENGTH = 2.0**28
NO_LIMIT = 2**62
HIT = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def matrix(values: pd.Series, dtype: str) -> np.ndarray:
    """The rows of a binary column that holds equally many numbers in each."""
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)


def spread_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample, each as far as possible from those before it."""
    length = np.linalg.norm(vectors, axis=1)
    units = vectors[length > 0] / length[length > 0, None]
    if not len(units):
        return np.eye(1, max(1, vectors.shape[1]))
    picked, nearest = [0], units @ units[0]
    while len(picked) < min(count, len(units)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[picked[-1]])
    return units[picked]


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles in radians; a vector of zeros, whose scores are all 0, gets right angles."""
    length = np.maximum(np.linalg.norm(vectors, axis=1), 1e-30)
    return np.arccos(np.clip(vectors @ directions.T / length[:, None], -1, 1))


def score_bounds(anchors: np.ndarray, anchor_length: np.ndarray, low: np.ndarray, high: np.ndarray,
                 shortest: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector of each window.

    ``anchors`` has an anchor's angles in each row; ``low`` and ``high`` have a window's smallest and
    largest angles, ``shortest`` and ``longest`` its vectors' lengths.
    """
    nearest, farthest = np.zeros((len(anchors), len(low))), np.full((len(anchors), len(low)), math.pi)
    for a, least, most in zip(anchors.T, low.T, high.T, strict=True):
        a = a[:, None]
        np.maximum(nearest, np.maximum(least - a, a - most) - ANGLE_SLACK, out=nearest)
        np.minimum(farthest, np.minimum(a + most, 2 * math.pi - a - least) + ANGLE_SLACK, out=farthest)
    top, bottom = np.cos(nearest), np.cos(np.clip(farthest, 0, math.pi))
    slack = SCORE_SLACK * anchor_length[:, None] * longest + 1
    return (anchor_length[:, None] * bottom * np.where(bottom > 0, shortest, longest) - slack,
            anchor_length[:, None] * top * np.where(top > 0, longest, shortest) + slack)


def integer_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact as long as no sum can pass 2**53."""
    longest = [np.sqrt((x.astype(float) ** 2).sum(1).max()) for x in (a, b)]
    if longest[0] * longest[1] < 2.0**52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def first_hits(scores: np.ndarray, wanted: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` best wanted scores of each row, equal ones by column."""
    if scores.shape[1] > count:
        masked = np.where(wanted, scores, -NO_LIMIT)
        wanted = wanted & (scores >= np.partition(masked, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(wanted)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def search_cell(rows: pd.DataFrame, wanted: pd.DataFrame, same_label: bool, count: int, window: int = 256) -> pd.DataFrame:
    """The best ``count`` rows of one part of the table for each wanted search of one group of anchors."""
    angles, vectors = matrix(rows["angles"], "<f4").astype(float), matrix(rows["vector"], "<i4")
    order = np.lexsort((angles.min(1), angles.argmin(1)))
    starts = np.arange(0, len(order), window)
    length = np.linalg.norm(vectors, axis=1)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()

    anchor_ids, first, anchor = np.unique(wanted["id"].to_numpy(), return_index=True, return_inverse=True)
    of_anchor = wanted.iloc[first]
    anchor_vectors, anchor_labels = matrix(of_anchor["vector"], "<i4"), of_anchor["label"].to_numpy()
    least, most = score_bounds(matrix(of_anchor["angles"], "<f4").astype(float), np.linalg.norm(anchor_vectors, axis=1),
                               *(f.reduceat(x[order], starts) for x in (angles, length) for f in (np.minimum, np.maximum)))
    lower, upper = wanted["lower"].to_numpy().copy(), wanted["upper"].to_numpy()
    best = np.full((len(wanted), count), -NO_LIMIT)  # the best scores so far, the worst of them first
    hits = []
    for w in np.argsort(-most.max(0)):
        asked = np.nonzero((most[anchor, w] >= lower) & (least[anchor, w] <= upper))[0]
        if not len(asked):
            continue
        near = order[starts[w] : starts[w] + window]
        near = near[np.argsort(ids[near])]
        needed, place = np.unique(anchor[asked], return_inverse=True)
        scores = integer_scores(anchor_vectors[needed], vectors[near])[place]
        fits = (anchor_labels[anchor[asked], None] == labels[near]) == same_label
        fits &= (anchor_ids[anchor[asked], None] != ids[near]) & (scores >= lower[asked, None]) & (scores <= upper[asked, None])
        row, column = first_hits(scores, fits, count)
        hits.append((asked[row], ids[near[column]], scores[row, column]))
        found = np.full((len(asked), count), -NO_LIMIT)
        found[row, np.arange(len(row)) - np.searchsorted(row, row)] = scores[row, column]
        best[asked] = np.sort(np.hstack([best[asked], found]), axis=1)[:, -count:]
        lower[asked] = np.maximum(lower[asked], best[asked, 0])
    query, found_ids, scores = (np.concatenate(x) for x in zip(*hits, strict=True)) if hits else (np.zeros(0, np.int64),) * 3
    kept = np.lexsort((found_ids, -scores, query))
    kept = kept[np.arange(len(kept)) - np.searchsorted(query[kept], query[kept]) < count]
    asked = wanted.iloc[query[kept]]
    return pd.DataFrame({"anchor_id": asked["id"].to_numpy(), "positive_id": asked["positive_id"].to_numpy(),
                         "positive_score": asked["upper"].to_numpy(), "found_id": found_ids[kept], "score": scores[kept]})


def search(rows: DataFrame, wanted: DataFrame, parts: int, groups: int, same_label: bool, count: int) -> DataFrame:
    """The best ``count`` rows for each search, with their ``rank`` from 1.

    Every part of the rows meets every group of anchors in a task of its own, so a task holds one part
    and one group whatever the size of the table.
    """
    table = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = wanted.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def cell(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return search_cell(left, right, same_label, count) if len(left) and len(right) else pd.DataFrame(columns=HIT.split()[::2])

    hits = table.groupBy("part", "group").cogroup(asked.groupBy("part", "group")).applyInPandas(cell, HIT)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def with_angles(rows: DataFrame, directions: int, sample: int) -> DataFrame:
    """``id``, ``label``, and as bytes the ``vector`` (32-bit integers) and its ``angles`` (32-bit floats)."""
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def padded(vectors) -> np.ndarray:
        out = np.zeros((len(vectors), width))
        for row, v in zip(out, vectors, strict=True):
            row[: len(v)] = v
        return out

    spread = spread_directions(padded([r.vector for r in picked]), directions)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = padded(batch["vector"])
            yield batch.assign(vector=[v.tobytes() for v in vectors.astype("<i4")],
                               angles=[a.tobytes() for a in angles_to(vectors, spread).astype("<f4")])

    return rows.mapInPandas(measure, "id bigint, label bigint, vector binary, angles binary")


def mine_negatives(vectors: DataFrame, is_anchor, count: int = 5, low_percent: int = 80, scale: int = 256,
                   part_rows: int = 32_768, directions: int = 16, sample: int = 1_000, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its ``count`` best positives, the ``count`` best negatives.

    ``is_anchor`` is a condition on the column ``id``. Components are multiplied by ``scale`` and rounded
    down; a score is the inner product of two such vectors. Positives have the anchor's label. Negatives have
    another one and a score from ``low_percent`` % of the positive's up to the positive's. Higher scores come
    first, equal ones by smaller id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; an anchor without positives or a positive without negatives gives no row.

    Rows with a null id, label, vector or component, or one that is not finite, take no part, nor do vectors
    of a scaled length from 2**28, whose scores could exceed 64 bits. A shorter vector counts as filled up
    with zeros. Of rows with one id, that with the smallest label and vector takes part. Other columns are not
    read; an empty table gives no rows. The reference directions come from at most ``sample`` vectors and
    affect only how many windows are scored, never the result.
    """
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_LENGTH / scale))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite) \
        .select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), scaled.alias("vector"))
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x) < MAX_LENGTH**2)
    rows = rows.withColumn("order", F.struct("label", "vector"))
    rows = stored(first_by_key(rows, "id", "order").drop("order"))
    measured = stored(with_angles(rows, directions, sample))
    sizes = measured.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    # As many parts as shuffle partitions, unless that makes them too large for a task or very small.
    wished = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, math.ceil(sizes.rows / part_rows), min(wished, math.ceil(sizes.rows / 1_000)))
    groups = max(1, math.ceil(sizes.anchors / 4_096))
    table = measured.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    anchors = stored(measured.where(is_anchor))
    positives = search(table, anchors.select("*", F.lit(0).cast("bigint").alias("positive_id"), F.lit(-NO_LIMIT).alias("lower"),
                                             F.lit(NO_LIMIT).alias("upper")), parts, groups, True, count)
    # A score below 0 has no negatives: the lower end of its range lies above the upper one.
    ranges = stored(positives.where("score >= 0").select(
        F.col("anchor_id").alias("id"), F.col("found_id").alias("positive_id"),
        F.expr(f"(score * {int(low_percent)} + 99) div 100").alias("lower"), F.col("score").alias("upper")))
    found = search(table, anchors.join(ranges, "id"), parts, groups, False, count)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
