"""A patch dataset that grows with its source: built once, opened by location, updated with new files.

Pixels are written once per image and split and never rewritten. What can change when files arrive, the
subsets, splits and class numbers, lies in a narrow table that every update writes anew as a version:

* ``settings/``            how images are cropped; fixed by the first build
* ``catalog/version=N/``   the deduplicated catalog of all files so far
* ``members/version=N/``   one row per subset and image: split, label, footer height, where its pixels lie, and
  the reason if the image was rejected
* ``invalid/version=N/``   subsets left out because their specification is invalid, with the reason
* ``pixels/run=R/kept=true/split=S/``  the patches an update added, under a name of its own, so that what an
  interrupted update left behind is never read
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.functions.instrument import footer_rows
from labprep.functions.large_rows import LARGE_ROW_FILES
from labprep.operators.filters import SubsetSpec
from labprep.operators.joins import join_wanted, maybe_broadcast
from labprep.operators.labels import class_dictionary, encode_labels
from labprep.operators.ordering import split_keeping
from labprep.operators.transforms import image_values
from labprep.plans import catalog as cat
from labprep.plans.patches import cut_patches
from labprep.plans.splits import TRAIN, named_subsets, train_pool, validate_specs
from labprep.presets import DEFAULT_PATCH_SIZE
from labprep.session import materialize

MEMBERS = ("subset string, split string, hash string, file_name string, label bigint, label_str string, footer int, "
           "run string, reason string, version int")
PIXELS = ("hash string, patch_index int, top int, left int, height int, width int, channels int, is_dark boolean, "
          "pixels binary, reason string, run string, kept boolean, split string")
KEY = ["split", "hash", "footer"]
UNKNOWN = -1  # the footer height of an unknown instrument


def _versions(spark: SparkSession, folder: str, complete: bool = False) -> list[int]:
    """Numbers of the ``version=N`` folders in ``folder``, or only of those written to their end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f.getPath() for f in files.listStatus(path)] if files.exists(path) else []
    return [int(p.getName().split("=")[1]) for p in found if not complete or files.exists(hadoop.Path(p, "_SUCCESS"))]


@dataclass(frozen=True)
class Cropping:
    """How images are cut: ``grid`` tiles, ``random`` squares or the ``whole`` image."""

    crop_type: str = "grid"
    size: int = DEFAULT_PATCH_SIZE
    crops: int = 10
    seed: int = 0
    default_footer: int | None = None


class PatchStore:
    """The patch dataset stored at ``root``; opening one that does not exist raises FileNotFoundError."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # A version counts once its members are written completely, which an update does last.
        done = _versions(spark, f"{self.root}/members", complete=True)
        if not done:
            raise FileNotFoundError(f"no stored patch dataset at {root}")
        self.version = max(done)
        settings = spark.read.schema("crop_type string, size int, crops int, seed bigint, default_footer int") \
            .parquet(f"{self.root}/settings").first()
        self.cropping = Cropping(**settings.asDict())

    def members(self, version: int | None = None) -> DataFrame:
        """One row per subset and image as of a version, rejected images included."""
        path = f"{self.root}/members"
        wanted = f"{path}/version={self.version if version is None else version}"
        return self.spark.read.schema(MEMBERS).option("basePath", path).parquet(wanted).drop("version")

    def rejects(self) -> DataFrame:
        """Images of the subsets that could not be cropped, with the reason."""
        return self.members().where(F.col("reason").isNotNull()).select("subset", "hash", "file_name", "reason")

    def invalid_subsets(self) -> DataFrame:
        """Subsets left out because of an invalid specification: ``subset, reason``."""
        return self.spark.read.parquet(f"{self.root}/invalid/version={self.version}")

    def pixels(self) -> DataFrame:
        return self.spark.read.schema(PIXELS).parquet(f"{self.root}/pixels")

    def patches(self, subset: str | None = None) -> DataFrame:
        """Every patch with its subset, split and label; the narrow member table is joined to the pixels."""
        members = self.members().where(F.col("reason").isNull())
        if subset is not None:
            members = members.where(F.col("subset") == subset)
        rows = join_wanted(self.pixels().where("kept").drop("kept", "reason"), members.drop("reason"), ["run", "split", "hash"])
        return rows.select("subset", "split", "hash", "file_name", "patch_index", "top", "left", "height", "width", "channels",
                           "label", "label_str", "is_dark", "pixels")

    def samples(self, fn: Callable, returns: str, subset: str | None = None, name: str = "value") -> DataFrame:
        """Every patch with what ``fn`` returns for its pixels, given as floats of shape (channels, height, width)."""
        value = image_values(fn, returns, F.col("pixels"), F.col("channels"), F.col("height"), F.col("width"))
        return self.patches(subset).withColumn(name, value).drop("pixels")


def member_rows(catalog: DataFrame, specs: dict[str, SubsetSpec], kept: DataFrame, cropping: Cropping,
                invalid: set[str]) -> DataFrame:
    """One row per subset and image with split, label and footer height; images in ``kept`` keep their split."""
    pool = train_pool(catalog, specs)
    dictionary = materialize(class_dictionary(pool))
    drawn = split_keeping(encode_labels(pool, dictionary), kept, "hash", specs[TRAIN].val_fraction or 0.0, cropping.seed)
    extra, _ = named_subsets(catalog, specs, dictionary, skip=invalid)
    columns = ["subset", "split", "hash", "file_name", "label", "label_str"]
    rows = drawn.withColumn("subset", F.lit(TRAIN)).select(columns).unionByName(extra.withColumn("split", F.col("subset")).select(columns))
    footer = F.coalesce(footer_rows("detector"), F.lit(cropping.default_footer), F.lit(UNKNOWN)).cast("int")
    return rows.join(catalog.select("hash", "detector", footer.alias("footer")), "hash")


def _write(spark: SparkSession, root: str, arrived: DataFrame, files: DataFrame, specs: dict[str, SubsetSpec],
           cropping: Cropping, before: PatchStore | None) -> PatchStore:
    errors = validate_specs(specs, "skip")
    catalog = cat.build_catalog(arrived).catalog
    stored = spark.createDataFrame([], MEMBERS).drop("version")
    if before:
        catalog = cat.merge_catalogs(spark.read.parquet(f"{root}/catalog/version={before.version}"), catalog)
        stored = before.members()
    catalog = materialize(catalog)

    kept = stored.where(F.col("subset") == TRAIN).select("hash", "split")
    members = materialize(member_rows(catalog, specs, kept, cropping, {name for name, _ in errors}))
    columns = ["subset", "split", "hash", "file_name", "label", "label_str", "footer"]
    if before and members.select(columns).exceptAll(stored.select(columns)).isEmpty() and stored.count() == members.count():
        return before
    version = max(_versions(spark, f"{root}/catalog"), default=0) + 1
    catalog.write.parquet(f"{root}/catalog/version={version}")
    spark.createDataFrame(errors, "subset string, reason string").write.parquet(f"{root}/invalid/version={version}")

    # Images cut before under the same footer height: where their pixels lie, or why they were rejected.
    places = stored.select(*KEY, "run", "reason").distinct()

    new = members.select(*KEY, "file_name", "detector").distinct()
    new = materialize(new.join(places, KEY, "left_anti"))
    # One that another split already holds is copied, the others are cut from their files.
    others = places.groupBy("hash", "footer").agg(F.min_by(F.struct("split", "run", "reason"), "split").alias("at"))
    copied = materialize(new.join(others, KEY[1:]).select("split", "hash", "at.run", "at.reason", F.col("at.split").alias("from")))
    cut = new.join(copied.select("split", "hash"), ["split", "hash"], "left_anti")
    labels = {"label": F.lit(None).cast("bigint"), "label_str": F.lit(None).cast("string")}
    patches = cut_patches(cut.withColumns(labels), files, cropping.crop_type, cropping.size, cropping.crops, cropping.seed,
                          cropping.default_footer).rows
    names = [c.split()[0] for c in PIXELS.split(", ") if c.split()[0] not in ("run", "kept")]
    rows = patches.select(names)
    if before:
        wanted = copied.where(F.col("reason").isNull()).select(F.col("split").alias("to"), "hash", "run", F.col("from").alias("split"))
        again = join_wanted(before.pixels().where("kept"), wanted, ["run", "split", "hash"])
        rows = rows.unionByName(again.withColumn("split", F.col("to")).select(names))
        refused = copied.where(F.col("reason").isNotNull()).select("split", "hash", "reason")
        rows = rows.unionByName(refused, allowMissingColumns=True)
    run = f"run-{uuid.uuid4().hex}"
    rows.withColumn("kept", F.col("reason").isNull()).write.options(**LARGE_ROW_FILES).partitionBy("kept", "split") \
        .parquet(f"{root}/pixels/run={run}")

    outcome = spark.read.schema(PIXELS).option("basePath", f"{root}/pixels").parquet(f"{root}/pixels/run={run}") \
        .select("split", "hash", "run", "reason").distinct()
    placed = new.select(*KEY).join(outcome, ["split", "hash"], "left") \
        .select(*KEY, F.coalesce("run", F.lit(run)).alias("run"),
                F.when(F.col("run").isNull(), "missing file").otherwise(F.col("reason")).alias("reason"))
    everywhere = maybe_broadcast(materialize(places.unionByName(placed)))
    final = members.join(everywhere, KEY).select(*columns, "run", "reason")
    final.write.parquet(f"{root}/members/version={version}")
    return PatchStore(spark, root)


def build_store(spark: SparkSession, files: DataFrame, specs: dict[str, SubsetSpec], root: str,
                cropping: Cropping = Cropping()) -> PatchStore:
    """Store the patches of all subsets of ``files`` below ``root``, which must not hold a dataset yet."""
    spark.createDataFrame([tuple(asdict(cropping).values())], "crop_type string, size int, crops int, seed bigint, default_footer int") \
        .write.parquet(f"{root.rstrip('/')}/settings")
    return _write(spark, root.rstrip("/"), files, files, specs, cropping, None)


def update_store(store: PatchStore, arrived: DataFrame, files: DataFrame, specs: dict[str, SubsetSpec]) -> PatchStore:
    """Bring a stored dataset up to date with ``arrived`` files; ``files`` lists all files, old ones included.

    Subsets and labels become those of one build over all files. An image of the train pool keeps its split.
    Only images that are new to a subset, or whose footer height changed because another name now stands for
    them, are written; the same update again writes nothing and leaves the version as it is.
    """
    return _write(store.spark, store.root, arrived, files, specs, store.cropping, store)
