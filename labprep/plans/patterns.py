"""Final materials by the shape of their scans: the mean signal of each, and scans that fit another one better."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labprep.operators.joins import join_wanted
from labprep.plans.signals import signal_rows
from labprep.presets import FINAL_MATERIALS, PAIRS_ROOT
from labprep.session import materialize
from labprep.sources.manifests import scan_path

TIE = 1e-9  # similarities this close count as equal


def labelled_signals(records: DataFrame, scan_files: DataFrame, folder: str = PAIRS_ROOT) -> DataFrame:
    """``path``, ``intensity`` and the sorted known ``materials`` that manifest records state for each scan.

    Scans that are missing, unusable or without area have no signal and are left out. A scan's signal is
    processed once, however many records name it.
    """
    stated = records.select(scan_path("xrd_file", folder).alias("path"), "finalmat").where(F.col("finalmat").isin(FINAL_MATERIALS))
    materials = materialize(stated.where(F.col("path").isNotNull()).groupBy("path").agg(F.sort_array(F.collect_set("finalmat")).alias("materials")))
    signals = signal_rows(join_wanted(scan_files.select("path", "content"), materials.select("path"), "path"))
    return join_wanted(signals.where(F.col("intensity").isNotNull()).select("path", "intensity"), materials, "path")


def mean_signals(signals: DataFrame) -> dict[str, np.ndarray]:
    """The mean signal of each material, a scan with two materials counting in both.

    Every task adds up its own signals first, so only one sum per task and material is shuffled; what
    reaches the driver is one vector per material of the fixed vocabulary.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for materials, intensity in zip(batch["materials"], batch["intensity"], strict=True):
                for material in materials:
                    sums[material] = sums.get(material, 0) + np.append(np.asarray(intensity, float), 1.0)
        if sums:
            yield pd.DataFrame({"finalmat": list(sums), "total": list(sums.values())})

    totals = signals.select("materials", "intensity").mapInPandas(add_up, "finalmat string, total array<double>")
    summed = totals.select("finalmat", F.posexplode("total").alias("k", "y")).groupBy("finalmat", "k").agg(F.sum("y").alias("y"))
    rows = summed.groupBy("finalmat").agg(F.sort_array(F.collect_list(F.struct("k", "y"))).alias("ys")).collect()
    vectors = {r.finalmat: np.array([e.y for e in r.ys]) for r in rows}
    return {m: vectors[m][:-1] / vectors[m][-1] for m in FINAL_MATERIALS if m in vectors}  # the last number is the count


def find_mislabelled(signals: DataFrame) -> DataFrame:
    """One row per scan and stated material: how well each fits, and whether another one fits better.

    Similarity is the cosine between a signal and a material's mean signal. Of equally similar materials the
    first of the vocabulary is the best.
    """
    means = mean_signals(signals)
    names, patterns = list(means), np.array([v / np.linalg.norm(v) for v in means.values()])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, materials, intensity in batch[["path", "materials", "intensity"]].itertuples(index=False):
                signal = np.asarray(intensity, float)
                similar = patterns @ (signal / np.linalg.norm(signal))
                best = int(np.argmax(similar >= similar.max() - TIE))
                rows += [(path, m, similar[names.index(m)], names[best], similar[best], names[best] != m) for m in materials]
            yield pd.DataFrame(rows, columns=["path", "finalmat", "own_similarity", "best_finalmat", "best_similarity", "mismatch"])

    return signals.mapInPandas(compare, "path string, finalmat string, own_similarity double, best_finalmat string, "
                                        "best_similarity double, mismatch boolean")
