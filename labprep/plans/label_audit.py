"""Pairs whose label is in doubt, because manifests, route and the image's own name contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.functions.names import canonical_material, name_is_parseable, with_name_fields
from labprep.operators.joins import maybe_broadcast
from labprep.plans.pairs import PAIR_ID
from labprep.presets import PAIRS_ROOT, ROUTES
from labprep.session import materialize
from labprep.sources.manifests import scan_path

FLAGS = ["unknown_route", "material_conflict", "scan_conflict", "image_conflict", "name_conflict"]


def _with_conflict(pairs: DataFrame, name: str, path: Column, files: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether pairs that name the same bytes as ``name`` state two or more routes.

    A missing file is the same only as one of its own path. Smallest and largest route tell whether there are
    two, so a file that many pairs name is one short row per task before anything is shuffled.
    """
    named = pairs.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("route").alias("low"), F.max("route").alias("high"))
    hashes = files.select("path", F.sha2("content", 256).alias("hash"))  # before the join, which moves no file's bytes
    same = materialize(named.withColumn("path", path).join(hashes, "path", "left").select(
        name, "low", "high", F.struct(F.col("hash").isNotNull(), F.coalesce("hash", "path")).alias("file")))
    doubtful = same.groupBy("file").agg(F.min("low").alias("a"), F.max("high").alias("b")).where("a != b")
    flagged = same.join(doubtful, "file", "left_semi").select(name, F.lit(True).alias(flag))
    return pairs.join(maybe_broadcast(materialize(flagged)), name, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def audit_labels(pairs: DataFrame, scan_files: DataFrame, image_files: DataFrame, folder: str = PAIRS_ROOT) -> DataFrame:
    """The pairs with at least one doubt about their label, and which doubts.

    * ``unknown_route``: the route is missing or none of the known ones
    * ``material_conflict``: the route doesn't begin with the stated final material
    * ``scan_conflict``, ``image_conflict``: pairs with the same scan or image, by its bytes, state other routes
    * ``name_conflict``: the material in the listed image's name doesn't end with the stated one

    What a pair leaves out contradicts nothing, except that a missing route is unknown. Repeated pairs stay.
    """
    def doubt(agrees: Column) -> Column:
        return F.coalesce(~agrees, F.lit(False))

    listed = image_files.where(name_is_parseable("path")).select(F.col("path").alias("sem_file"))
    named = with_name_fields(listed.join(pairs.select("sem_file").distinct(), "sem_file", "left_semi"), "sem_file")
    materials = named.select("sem_file", canonical_material("material").alias("named_material"))
    found = _with_conflict(pairs, "xrd_file", scan_path("xrd_file", folder), scan_files, "scan_conflict")
    found = _with_conflict(found, "sem_file", F.col("sem_file"), image_files, "image_conflict")
    found = found.join(maybe_broadcast(materialize(materials)), "sem_file", "left")
    flagged = found.select(
        *PAIR_ID,
        (~F.coalesce(F.col("route").isin(ROUTES), F.lit(False))).alias("unknown_route"),
        doubt(F.startswith("route", "finalmat")).alias("material_conflict"),
        "scan_conflict", "image_conflict",
        doubt(F.endswith("named_material", "finalmat")).alias("name_conflict"))
    return flagged.where(" or ".join(FLAGS))
