"""Paired dataset: manifests -> scans and micrographs paired, folded, processed and stored.

Pairs are narrow metadata rows. Scans and images are each processed once per distinct file
(a scan once per content hash and route, an image once per path) and meet the pairs only in
the index, so a scan named by a tenth of all records is still read and processed once. File
contents are joined to the wanted paths through a size-checked broadcast, never by
shuffling file bytes when the wanted set is small.

Stored layout below ``root``:

* ``signals/``  ``hash16, route, xrd_file, grid_start, grid_stop, grid_points, intensity``;
  appended by each run for keys not yet stored (restarts skip finished work)
* ``scans/``    ``hash16, reader, reason``: whether the reader of a name's suffix takes a content; a
  pair is accepted only if its own scan file is
* ``images/``   one row per paired image: ``sem_file, image_reason, channels`` and its ``crops``
  (``patch_index, top, left, height, width, pixels``)
* ``index/``    one row per pair and crop, partitioned by ``fold``, with ``row_index``
* ``rejects/``  pairs that could not be built, with a reason
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.functions.large_rows import LARGE_ROW_FILES
from labprep.operators.images import patch_stage
from labprep.operators.joins import join_wanted, maybe_broadcast
from labprep.operators.labels import fixed_code
from labprep.operators.dedup import first_by_key
from labprep.operators.ordering import assign_folds
from labprep.plans import signals as sig
from labprep.session import materialize
from labprep.presets import (FINAL_MATERIALS, GRID_POINTS, GRID_START, GRID_STOP, PAIRED_CROP_SIZE,
                             PAIRED_CROPS, PAIRED_FOLDS, PAIRED_FOOTER_ROWS, PAIRS_ROOT, ROUTES)
from labprep.sources.files import base_name
from labprep.sources.manifests import scan_path
from labprep.sources.scans import reader

PAIR_ID = ["manifest_path", "record_index", "sem_index"]
INDEX_COLUMNS = ["row_index", "fold", "route", "finalmat", "xrd_file", "sem_file", "crop_index"]
INDEX_SCHEMA = ("row_index bigint, route string, finalmat string, xrd_file string, sem_file string, crop_index int, "
                "scan_hash16 string, fold int")


def with_fixed_labels(pairs: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(labeled, rejects)``: ``route_label`` and ``finalmat_label`` from the fixed vocabularies.

    Unknown values go to rejects naming the value, or fail the job when ``strict``.
    """
    staged = (pairs.withColumn("route_label", fixed_code("route", ROUTES))
              .withColumn("finalmat_label", fixed_code("finalmat", FINAL_MATERIALS)))

    def missing(code: str) -> Column:
        return F.coalesce(F.col(code), F.lit(-1)) < 0

    unknown = (F.when(missing("route_label"), F.concat(F.lit("unknown route: "), F.coalesce("route", F.lit("NULL"))))
               .when(missing("finalmat_label"),
                     F.concat(F.lit("unknown finalmat: "), F.coalesce("finalmat", F.lit("NULL")))))
    if strict:
        unknown = F.when(unknown.isNotNull(), F.raise_error(unknown))
    staged = staged.withColumn("__reason", unknown)
    labeled = staged.where(F.col("__reason").isNull()).drop("__reason")
    rejects = staged.where(F.col("__reason").isNotNull()).select(*PAIR_ID, F.col("__reason").alias("reason"))
    return labeled, rejects


def existing_signal_keys(outputs: DataFrame, complete_bytes: int | None = None) -> DataFrame:
    """``(hash16, route)`` of stored signal files named ``{hash16}-{route}.npy``.

    With ``complete_bytes``, shorter (partly written) files count as absent.
    """
    name = base_name("path")
    pattern = r"^([0-9a-f]{16})-(.*)\.npy$"
    keyed = outputs.select(F.regexp_extract(name, pattern, 1).alias("hash16"),
                           F.regexp_extract(name, pattern, 2).alias("route"), "length")
    keyed = keyed.where(F.col("hash16") != "")
    if complete_bytes is not None:
        keyed = keyed.where(F.col("length") >= complete_bytes)
    return keyed.select("hash16", "route").distinct()


def scan_hashes(pairs: DataFrame, scan_files: DataFrame, folder: str = PAIRS_ROOT) -> DataFrame:
    """``(xrd_file, hash16)`` for every scan named by a pair that exists in the listing.

    Pairs are reduced to distinct scan names first, so a hot scan is one row; the content is
    hashed where it is read, so the join moves 16 digits per file at any data size.
    """
    wanted = pairs.select("xrd_file").where(F.col("xrd_file").isNotNull()).distinct() \
        .select("xrd_file", scan_path("xrd_file", folder).alias("path"))
    hashed = scan_files.select("path", F.substring(F.sha2(F.col("content"), 256), 1, 16).alias("hash16"))
    return hashed.join(wanted, "path").select("xrd_file", "hash16")


def signal_candidates(pairs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Distinct ``(hash16, route)`` over all pairs whose scan exists, with the smallest ``xrd_file``."""
    keys = pairs.select("xrd_file", "route").where(F.col("xrd_file").isNotNull()).distinct()
    keyed = keys.join(hashes, "xrd_file")
    return keyed.groupBy("hash16", "route").agg(F.min("xrd_file").alias("xrd_file"))


def without_stored(keys: DataFrame, existing: DataFrame) -> DataFrame:
    """``keys`` whose ``(hash16, route)`` is not in ``existing``; NULL routes match each other."""
    stored = existing.select(F.col("hash16").alias("__hash16"), F.col("route").alias("__route"))
    same = (F.col("hash16") == F.col("__hash16")) & F.col("route").eqNullSafe(F.col("__route"))
    return keys.join(stored, same, "left_anti")


def pending_signals(pairs: DataFrame, hashes: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates whose output does not exist yet (an anti join on both key parts)."""
    return without_stored(signal_candidates(pairs, hashes), existing)


def dangling_pair_references(records: DataFrame, scan_files: DataFrame, image_files: DataFrame,
                             folder: str = PAIRS_ROOT) -> DataFrame:
    """Pairs (and records without images) whose scan or image is not in the listings."""
    rows = records.select("manifest_path", "record_index", "xrd_file",
                          F.explode_outer(F.when(F.size("sem_files") > 0, F.col("sem_files"))).alias("sem_file"))
    scans = scan_files.select(F.col("path").alias("__scan"), F.lit(True).alias("__scan_ok"))
    images = image_files.select(F.col("path").alias("__image"), F.lit(True).alias("__image_ok"))
    joined = (rows.join(scans, scan_path("xrd_file", folder) == F.col("__scan"), "left")
              .join(images, F.col("sem_file") == F.col("__image"), "left"))
    flagged = joined.select(
        "manifest_path", "record_index", "sem_file", "xrd_file",
        F.col("__scan_ok").isNull().alias("missing_scan"),
        (F.col("sem_file").isNotNull() & F.col("__image_ok").isNull()).alias("missing_image"))
    return flagged.where(F.col("missing_scan") | F.col("missing_image"))


def fold_leakage_report(folded: DataFrame) -> DataFrame:
    """Scans and images whose pairs lie in two or more folds, with the folds sorted.

    Reduced to distinct ``(kind, file, fold)`` first, so each group holds at most k folds.
    """
    items = folded.select(F.explode(F.array(
        F.struct(F.lit("scan").alias("kind"), F.col("xrd_file").alias("file"), "fold"),
        F.struct(F.lit("image").alias("kind"), F.col("sem_file").alias("file"), "fold"))).alias("i")).select("i.*")
    per = items.where(F.col("file").isNotNull()).distinct()
    grouped = per.groupBy("kind", "file").agg(F.sort_array(F.collect_list("fold")).alias("folds"))
    return (grouped.where(F.size("folds") >= 2)
            .select("kind", "file", F.size("folds").cast("int").alias("n_folds"), "folds"))


def cross_validation_sets(folded: DataFrame, scan_files: DataFrame, image_files: DataFrame, folds: int = PAIRED_FOLDS,
                          folder: str = PAIRS_ROOT) -> DataFrame:
    """The role of every pair while each fold in turn is held out: ``test``, ``train`` or ``left_out``.

    A pair outside the held-out fold is left out if its scan or image also occurs inside. Files are the same
    when their bytes are, whatever their names; a missing file is the same only as one of its name. Each
    file is reduced to the few folds it occurs in, so pairs are never compared with one another.
    """
    def with_folds_of(pairs: DataFrame, name: str, path: Column, files: DataFrame) -> DataFrame:
        """Add ``<name>_folds``: every fold in which the bytes of the file occur."""
        named = folded.where(F.col(name).isNotNull()).select(name, "fold").distinct().withColumn("path", path)
        hashes = files.select("path", F.sha2("content", 256).alias("hash"))
        same = materialize(named.join(hashes, "path", "left").select(name, "fold", F.coalesce("hash", "path").alias("file")))
        occurs = same.groupBy("file").agg(F.collect_set("fold").alias(f"{name}_folds"))
        # One row per file name: broadcast when small, as a scan named by many pairs is a hot key.
        return pairs.join(maybe_broadcast(same.select(name, "file").distinct().join(occurs, "file").drop("file")), name, "left")

    pairs = with_folds_of(folded, "xrd_file", scan_path("xrd_file", folder), scan_files)
    pairs = with_folds_of(pairs, "sem_file", F.col("sem_file"), image_files)
    held_out = F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("held_out")
    shared = [F.coalesce(F.array_contains(f"{name}_folds", F.col("held_out")), F.lit(False)) for name in ("xrd_file", "sem_file")]
    role = F.when(F.col("fold") == F.col("held_out"), "test").when(shared[0] | shared[1], "left_out").otherwise("train")
    return pairs.select("*", held_out).select("held_out", *PAIR_ID, "fold", role.alias("role"))


def route_fold_balance(folded_labeled: DataFrame) -> DataFrame:
    """Pairs per (fold, route_label)."""
    return folded_labeled.groupBy("fold", "route_label").agg(F.count(F.lit(1)).alias("n"))


@dataclass
class PairedBuild:
    root: str
    index: DataFrame
    rejects: DataFrame


def _image_crops(pairs: DataFrame, image_files: DataFrame, seed: int, size: int, crops: int) -> DataFrame:
    """Ten seeded random crops of every distinct paired image (footer of 60 rows trimmed)."""
    wanted = pairs.select(F.col("sem_file").alias("path")).distinct()
    files = join_wanted(image_files.select("path", "content"), wanted, "path")
    staged = files.select(
        F.col("path").alias("sem_file"),
        patch_stage(F.col("content"), F.lit(PAIRED_FOOTER_ROWS), F.lit("random"), F.lit(int(size)),
                    F.lit(int(crops)), F.lit(int(seed)), F.sha2(F.col("content"), 256)).alias("out"))
    return staged


def build_paired_dataset(spark: SparkSession, records: DataFrame, scan_files: DataFrame,
                         image_files: DataFrame, root: str, seed: int = 0, folds: int = PAIRED_FOLDS,
                         crop_size: int = PAIRED_CROP_SIZE, crops: int = PAIRED_CROPS,
                         folder: str = PAIRS_ROOT) -> PairedBuild:
    """Build (or resume) the paired dataset under ``root`` and return its index and rejects."""
    from labprep.sources.manifests import explode_pairs

    pairs = materialize(explode_pairs(records))
    folded = assign_folds(pairs, PAIR_ID, folds, seed)
    hashes = materialize(scan_hashes(pairs, scan_files, folder))

    # Signals: only keys not stored yet by an earlier (possibly interrupted) run.
    stored = _read_or_none(spark, f"{root}/signals")
    existing = (stored.select("hash16", "route").distinct() if stored is not None
                else spark.createDataFrame([], "hash16 string, route string"))
    known = _read_or_none(spark, f"{root}/scans")
    # Equal bytes are tried once per reader, since one name's suffix may be refused and another's not.
    named = materialize(pairs.select("xrd_file", "route").distinct().join(hashes, "xrd_file")
                        .withColumn("reader", reader("xrd_file")))
    pending = named
    if known is not None:
        unjudged = named.join(known, ["hash16", "reader"], "left_anti")
        refused = known.where(F.col("reason").isNotNull())
        pending = unjudged.unionByName(without_stored(named, existing).join(refused, ["hash16", "reader"], "left_anti"))
    tries = materialize(pending.groupBy("hash16", "reader").agg(F.min("xrd_file").alias("tried")))
    todo_files = join_wanted(scan_files.select("path", "length", "modificationTime", "content"),
                             tries.select(scan_path("tried", folder).alias("path")), "path")
    processed = materialize(tries.join(sig.signal_rows(todo_files), scan_path("tried", folder) == F.col("path"))
                            .select("hash16", "reader", "intensity", "reason").dropDuplicates(["hash16", "reader"]))
    done = processed.where(F.col("reason").isNull()).select("hash16", "reader", "intensity")
    accepted = without_stored(named, existing).join(done.select("hash16", "reader"), ["hash16", "reader"])
    todo = first_by_key(accepted, ["hash16", "route"], "xrd_file")
    new_signals = (todo.join(done, ["hash16", "reader"])
                   .select("hash16", "route", "xrd_file", F.lit(GRID_START).alias("grid_start"),
                           F.lit(GRID_STOP).alias("grid_stop"), F.lit(GRID_POINTS).alias("grid_points"),
                           "intensity"))
    new_signals.write.mode("append").parquet(f"{root}/signals")
    # Written after the signals, so a build that stops in between judges these scans again.
    verdicts = processed.select("hash16", "reader", "reason")
    if known is not None:
        verdicts = verdicts.join(known, ["hash16", "reader"], "left_anti")
    verdicts.write.mode("append").parquet(f"{root}/scans")
    judged = spark.read.parquet(f"{root}/scans").dropDuplicates(["hash16", "reader"]).select(
        "hash16", "reader", F.col("reason").alias("scan_reason"), F.lit(True).alias("judged"))

    # Images: each distinct paired image decoded and cropped once, stored with its status.
    (_image_crops(pairs, image_files, seed, crop_size, crops)
     .select("sem_file", F.col("out.reason").alias("image_reason"), F.col("out.channels").alias("channels"),
             F.col("out.patches").alias("crops"))
     .write.options(**LARGE_ROW_FILES).mode("overwrite").parquet(f"{root}/images"))
    image_status = spark.read.parquet(f"{root}/images").select("sem_file", "image_reason", "channels")

    # Narrow per-scan and per-image tables, broadcast when small: a scan named by a large share
    # of the pairs would otherwise make one shuffle partition hold all of its pairs.
    checked = (folded.join(maybe_broadcast(hashes), "xrd_file", "left").withColumn("reader", reader("xrd_file"))
               .join(maybe_broadcast(judged), ["hash16", "reader"], "left")
               .join(maybe_broadcast(image_status), "sem_file", "left"))
    reason = (F.when(F.col("hash16").isNull(), F.lit("missing_scan"))
              .when(F.col("judged").isNull() | F.col("scan_reason").isNotNull(),
                    F.concat(F.lit("bad_scan: "), F.coalesce("scan_reason", F.lit("unread"))))
              .when(F.col("image_reason").isNull() & F.col("channels").isNull(), F.lit("missing_image"))
              .when(F.col("image_reason").isNotNull(), F.concat(F.lit("bad_image: "), F.col("image_reason"))))
    checked = checked.withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull())
    index = (ok.select("fold", "pos", "route", "finalmat", "xrd_file", "sem_file", "hash16",
                       F.explode(F.sequence(F.lit(0), F.lit(crops - 1))).alias("crop_index"))
             .select("fold", (F.col("pos") * crops + F.col("crop_index")).alias("row_index"),
                     "route", "finalmat", "xrd_file", "sem_file", "crop_index",
                     F.col("hash16").alias("scan_hash16")))
    index.write.mode("overwrite").partitionBy("fold").parquet(f"{root}/index")
    rejects = checked.where(F.col("reason").isNotNull()).select(*PAIR_ID, "xrd_file", "sem_file", "reason")
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    return PairedBuild(root=root, index=spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index"),
                       rejects=spark.read.parquet(f"{root}/rejects"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if fs.exists(hpath) else None


READ_MODES = ("paired", "sem", "xrd")


def read_paired(spark: SparkSession, root: str, mode: str = "paired", folds: list[int] | None = None) -> DataFrame:
    """Samples of a stored paired dataset.

    ``paired``: every index row with intensity, crop pixels and the route code; ``sem``: the
    same without intensity; ``xrd``: the first index row of each scan with intensity and the
    final-material code. Unknown class names fail naming the value.
    """
    if mode not in READ_MODES:
        raise ValueError(f"mode must be one of {READ_MODES}, not {mode!r}")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index")
    if folds is not None:
        index = index.where(F.col("fold").isin([int(f) for f in folds]))
    route_code = fixed_code("route", ROUTES)
    mat_code = fixed_code("finalmat", FINAL_MATERIALS)

    def checked(code, name):
        return F.when(code >= 0, code).otherwise(
            F.raise_error(F.concat(F.lit(f"unknown {name}: "), F.coalesce(F.col(name), F.lit("NULL")))))

    signals = spark.read.parquet(f"{root}/signals").select(
        F.col("hash16").alias("scan_hash16"), "route", "intensity")
    crops = (spark.read.parquet(f"{root}/images").where(F.col("image_reason").isNull())
             .select("sem_file", F.inline("crops"))
             .select("sem_file", F.col("patch_index").alias("crop_index"), "pixels"))
    if mode == "xrd":
        first = first_by_key(index, ["xrd_file"], "row_index")
        out = (first.join(signals, ["scan_hash16", "route"])
               .select("fold", "xrd_file", F.lit(None).cast("string").alias("sem_file"),
                       F.lit(None).cast("int").alias("crop_index"),
                       checked(mat_code, "finalmat").alias("label"), "intensity",
                       F.lit(None).cast("binary").alias("pixels")))
        return out
    rows = index.join(crops, ["sem_file", "crop_index"])
    if mode == "paired":
        rows = rows.join(signals, ["scan_hash16", "route"])
        intensity = F.col("intensity")
    else:
        intensity = F.lit(None).cast("array<float>")
    return rows.select("fold", "xrd_file", "sem_file", "crop_index", checked(route_code, "route").alias("label"),
                       intensity.alias("intensity"), "pixels")
