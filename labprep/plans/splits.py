"""Splits job: catalog + subset specification -> labeled train/val rows and extra subsets.

The train pool (subset ``train``) is filtered, labeled by its sorted class strings, and split
into exact-size validation and training parts by a seeded permutation. Every other subset is
filtered from the whole catalog in one pass, so subsets may overlap train and each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labprep.operators.filters import SubsetSpec, filter_spec, spec_errors, tag_subsets
from labprep.operators.joins import maybe_broadcast
from labprep.operators.labels import class_dictionary, class_string, encode_labels
from labprep.operators.ordering import split_train_val

TRAIN = "train"
SPLIT_COLUMNS = ["split", "hash", "file_name", "label", "label_str"]

_ERROR_SCHEMA = T.StructType([T.StructField("subset", T.StringType(), False),
                              T.StructField("reason", T.StringType(), False)])


@dataclass
class SplitsResult:
    splits: DataFrame           # split, hash, file_name, label, label_str
    rejects: DataFrame          # extra-subset rows of classes unseen in train
    spec_errors: DataFrame      # invalid subsets that were skipped


def validate_specs(specs: dict[str, SubsetSpec], on_invalid: str = "fail") -> list[tuple[str, str]]:
    """Check every subset before any job starts; fail, or return the ones to skip."""
    if on_invalid not in ("fail", "skip"):
        raise ValueError(f"on_invalid must be 'fail' or 'skip', not {on_invalid!r}")
    errors = spec_errors(specs)
    if errors and on_invalid == "fail":
        raise ValueError("invalid subset specification: " + "; ".join(f"{s}: {r}" for s, r in errors))
    if TRAIN in dict(errors):
        raise ValueError(f"the {TRAIN} subset is invalid: {dict(errors)[TRAIN]}")
    return errors


def error_rows(spark: SparkSession, errors: list[tuple[str, str]]) -> DataFrame:
    """Invalid subsets as a table: ``subset, reason``."""
    return spark.createDataFrame(errors, _ERROR_SCHEMA)


def train_pool(catalog: DataFrame, specs: dict[str, SubsetSpec]) -> DataFrame:
    """Catalog rows of the train subset."""
    if TRAIN not in specs:
        raise ValueError(f"no {TRAIN} subset in the specification")
    return filter_spec(catalog, specs[TRAIN])


def named_subsets(catalog: DataFrame, specs: dict[str, SubsetSpec], dictionary: DataFrame | None,
                  skip: set[str] = frozenset()) -> tuple[DataFrame, DataFrame]:
    """Every extra subset at once: ``(subset, subset_type, hash, file_name, label, label_str)``.

    Types other than ``trainval`` get label -1 and ``ood``. ``trainval`` subsets take labels
    from the train dictionary; their rows of unseen classes are returned as rejects.
    """
    extra = [s for name, s in sorted(specs.items()) if name != TRAIN and name not in skip]
    tagged = class_string(tag_subsets(catalog, extra))
    ood = (tagged.where(F.col("subset_type") != "trainval")
           .withColumn("label", F.lit(-1).cast("long")).withColumn("label_str", F.lit("ood")))
    labeled = tagged.where(F.col("subset_type") == "trainval")
    if dictionary is None:
        dictionary = labeled.select("label_str", F.lit(None).cast("long").alias("label")).limit(0)
    with_label = labeled.join(maybe_broadcast(dictionary), "label_str", "left")
    cols = ["subset", "subset_type", "hash", "file_name", "label", "label_str"]
    rows = ood.select(*cols).unionByName(with_label.where(F.col("label").isNotNull()).select(*cols))
    rejects = with_label.where(F.col("label").isNull()).select(
        "subset", "hash", "file_name", F.concat(F.lit("unseen class: "), F.col("label_str")).alias("reason"))
    return rows, rejects


def subset_train_overlap(catalog: DataFrame, specs: dict[str, SubsetSpec], skip: set[str] = frozenset()) -> DataFrame:
    """Per extra subset and class: its images, those also in the train pool, and whether the pool has the class.

    Each catalog row is tested against all subsets at once, the train pool among them, so the images are
    compared without a join; only the classes of the pool are joined to the counts.
    """
    extra = [s for name, s in sorted(specs.items()) if name != TRAIN and name not in skip]
    rows = class_string(catalog).withColumn("in_pool", F.coalesce(specs[TRAIN].predicate(), F.lit(False)))
    counts = tag_subsets(rows, extra).groupBy("subset", "label_str").agg(
        F.count("*").alias("n_images"), F.count_if("in_pool").alias("n_in_pool"))
    classes = rows.groupBy("label_str").agg(F.max("in_pool").alias("class_in_pool"))
    return counts.join(classes, "label_str").select("subset", "label_str", "n_images", "n_in_pool", "class_in_pool")


def build_splits(spark: SparkSession, catalog: DataFrame, specs: dict[str, SubsetSpec],
                 seed: int = 0, on_invalid: str = "fail") -> SplitsResult:
    """Labeled train and validation rows plus every extra subset (``split`` = subset name)."""
    errors = validate_specs(specs, on_invalid)
    train_spec = specs[TRAIN]
    pool = train_pool(catalog, specs)
    dictionary = class_dictionary(pool)
    labeled = encode_labels(pool, dictionary)
    val_fraction = train_spec.val_fraction if train_spec.val_fraction is not None else 0.0
    split = split_train_val(labeled, "hash", val_fraction, seed).select(*SPLIT_COLUMNS)
    extra, rejects = named_subsets(catalog, specs, dictionary, skip={s for s, _ in errors})
    extra = extra.select(F.col("subset").alias("split"), "hash", "file_name", "label", "label_str")
    return SplitsResult(splits=split.unionByName(extra), rejects=rejects,
                        spec_errors=error_rows(spark, errors))


def class_counts_by_split(splits: DataFrame) -> DataFrame:
    """Images per (split, label) for the train and val splits."""
    return (splits.where(F.col("split").isin("train", "val"))
            .groupBy("split", "label", "label_str").agg(F.count(F.lit(1)).alias("n")))
