"""Final materials told from stored signals: a classifier, judged on scans it has never seen.

A signal is reduced to short bins of its square root, so that a few tall peaks don't outweigh the rest, and
scaled to length one. Multinomial logistic regression on those bins gives each material's probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labprep.operators.ordering import shuffle_rows
from labprep.presets import FINAL_MATERIALS, PAIRED_FOLDS
from labprep.session import materialize

BINS = 256


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def binned(intensity: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The signal's shape in ``BINS`` even bins, as a vector of length one."""
    for signals in intensity:
        out = []
        for s in signals:
            bins = np.sqrt(np.maximum(np.asarray(s, float), 0)).reshape(BINS, -1).mean(axis=1)
            out.append(bins / max(np.linalg.norm(bins), 1e-300))
        yield pd.Series(out)


def scan_features(signals: DataFrame, scan_files: DataFrame, seed: int, folds: int = PAIRED_FOLDS) -> DataFrame:
    """``path``, ``materials``, ``features`` and ``fold`` of labelled signals; scans with equal bytes share a fold."""
    hashes = scan_files.select("path", F.sha2("content", 256).alias("hash"))
    shapes = materialize(signals.select("path", "materials", binned("intensity").alias("features")).join(hashes, "path"))
    dealt = shuffle_rows(shapes.select("hash").distinct(), "hash", seed).select("hash", (F.col("pos") % folds + 1).cast("int").alias("fold"))
    return materialize(shapes.join(dealt, "hash").drop("hash"))


def fit_materials(labelled: DataFrame) -> LogisticRegressionModel | None:
    """A classifier for ``features`` with ``materials``; None without any row.

    A scan with two materials is an example of both.
    """
    code = F.array_position(F.lit(FINAL_MATERIALS), F.col("material")) - 1
    rows = labelled.select("features", F.explode("materials").alias("material")).select(
        array_to_vector("features").alias("features"), code.cast("double").alias("label"))
    if rows.isEmpty():
        return None
    return LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, standardization=False).fit(rows)


def predict_materials(model: LogisticRegressionModel | None, shapes: DataFrame, known: list[str]) -> DataFrame:
    """``shapes`` with the most probable of the ``known`` materials and its probability.

    Of equally probable materials the first of the vocabulary is taken. Without a model both are NULL.
    """
    if model is None:
        return shapes.drop("features").withColumns({"predicted": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    scored = model.transform(shapes.withColumn("vector", array_to_vector("features")).drop("features")
                             .withColumnRenamed("vector", "features")).withColumn("p", vector_to_array("probability"))
    # A material that training has not seen takes no part; the others' shares add up to one.
    shares = [F.get("p", FINAL_MATERIALS.index(m)) for m in known]
    best = F.greatest(*shares) if len(shares) > 1 else shares[0]
    first = F.coalesce(*[F.when(share == best, F.lit(m)) for m, share in zip(known, shares, strict=True)])
    return scored.select(*[c for c in shapes.columns if c != "features"], first.alias("predicted"),
                         (best / sum(shares[1:], shares[0])).alias("probability"))


def known_materials(labelled: DataFrame) -> list[str]:
    found = {r.m for r in labelled.select(F.explode("materials").alias("m")).distinct().collect()}
    return [m for m in FINAL_MATERIALS if m in found]


def cross_validate(shapes: DataFrame, folds: int = PAIRED_FOLDS) -> DataFrame:
    """One row per scan and stated material, predicted by a classifier trained on the other folds only."""
    parts = []
    for fold in range(1, folds + 1):
        others = shapes.where(F.col("fold") != fold)
        parts.append(predict_materials(fit_materials(others), shapes.where(F.col("fold") == fold), known_materials(others)))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return materialize(every.select("path", F.explode("materials").alias("finalmat"), "fold", "predicted", "probability"))


def prediction_report(predictions: DataFrame) -> DataFrame:
    """Right and wrong predictions per stated material."""
    right = F.coalesce(F.col("predicted") == F.col("finalmat"), F.lit(False))
    return predictions.groupBy("finalmat").agg(F.count_if(right).alias("n_right"), F.count_if(~right).alias("n_wrong"))
