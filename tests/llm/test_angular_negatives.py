"""Hard negatives against scoring every pair, and the angular bounds against exact scores."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from labprep.llm.angular_negatives import angles_to, mine_negatives, score_bounds, spread_directions

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector string"


def every_pair(rows: list[tuple]) -> set[tuple]:
    usable = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        ranked = sorted((-int(vector @ v), i, other) for i, (other, v) in usable.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
            out |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near[:5])}
    return out


def test_negatives_equal_scoring_every_pair(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist() for i in range(1500)]
    vectors[40:400] = [vectors[40]] * 360  # one vector with a large share of the rows, so many ties
    rows = [(i, v, i % 4, "x", "y") for i, v in enumerate(vectors)]
    odd = [(None, vectors[0], 1), (2000, None, 1), (2010, vectors[1], None), (2020, [None] * 8, 1), (2030, [math.nan] * 8, 1),
           (2040, [math.inf] * 8, 2), (2050, [0.0] * 8, 3)]
    rows += [(*r, "x", "y") for r in odd]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA)  # repeated rows count once
    got = [tuple(r) for r in mine_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 1000 and set(got) == every_pair(rows)
    assert mine_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_bounds_hold_and_exclude_far_windows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(10, 32)) * 300
    vectors = np.floor(np.repeat(centres, 50, 0) + rng.normal(size=(500, 32)) * 20)
    angles, length = angles_to(vectors, spread_directions(vectors, 16)), np.linalg.norm(vectors, axis=1)
    window = [f.reduceat(x, range(0, 500, 50)) for x in (angles, length) for f in (np.minimum, np.maximum)]
    low, high = score_bounds(angles, length, *window)
    scores = (vectors @ vectors.T).reshape(500, 10, 50)
    assert (low <= scores.min(2)).all() and (scores.max(2) <= high).all()
    own = np.repeat(np.arange(10), 50)
    least_own = scores[np.arange(500), own].min(1)
    assert (high < least_own[:, None]).mean() > 0.8  # most windows of other centres need no scoring
