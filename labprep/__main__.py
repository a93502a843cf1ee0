"""Command line: run one job over a folder of input tables.

    python -m labprep build_catalog /path/to/tables
    python -m labprep class_counts_by_split /path/to/tables --show 50
    python -m labprep preprocess_signals /path/to/tables --out /shared/signals.parquet
    python -m labprep build_dataset /folder/of/images --subsets subsets.parquet --out /shared/dataset --crop grid --size 128

``build_dataset`` stores the patches of a folder of image files; run again on the same dataset it adds the
files that have arrived since. All other jobs are the public functions of ``labprep.jobs`` that take ``(spark, data_dir)``. Without
``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from labprep.jobs import catalog, images, pairs, reports, signals
from labprep.operators.filters import load_subset_specs
from labprep.plans.patch_store import Cropping, PatchStore, build_store, update_store
from labprep.plans.patches import CROP_TYPES
from labprep.presets import DEFAULT_PATCH_SIZE
from labprep.session import build_session
from labprep.sources.files import read_folder


def available_jobs() -> dict:
    jobs = {}
    for module in (catalog, images, pairs, reports, signals):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def build_dataset(spark, args) -> DataFrame:
    """Build the patch dataset at ``--out`` from a folder of real files, or bring it up to date; count its patches."""
    files, specs = read_folder(spark, args.data_dir), load_subset_specs(spark.read.parquet(args.subsets))
    try:
        store = PatchStore(spark, args.out)
    except FileNotFoundError:
        store = build_store(spark, files, specs, args.out, Cropping(args.crop, args.size, seed=args.seed))
    else:
        store = update_store(store, files, files, specs)
    return store.patches().groupBy("subset", "split").count()


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="labprep", description="Run one labprep job.")
    parser.add_argument("job", choices=[*sorted(jobs), "build_dataset"])
    parser.add_argument("data_dir", help="folder holding micrographs.parquet, diffraction_files.parquet, ...")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the cluster's default")
    parser.add_argument("--partitions", type=int, default=None, help="shuffle partitions; omit for Spark's default")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this path")
    cropping = parser.add_argument_group("build_dataset")
    cropping.add_argument("--subsets", help="Parquet table with the subset specification")
    cropping.add_argument("--crop", default="grid", choices=CROP_TYPES, help="how images are cut")
    cropping.add_argument("--size", type=int, default=DEFAULT_PATCH_SIZE, help="edge of a patch in pixels")
    cropping.add_argument("--seed", type=int, default=0, help="seed of random crops and of the validation split")
    args = parser.parse_args(argv)
    if args.job == "build_dataset" and not (args.subsets and args.out):
        parser.error("build_dataset needs --subsets and --out")
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    if args.job == "build_dataset":
        build_dataset(spark, args).show(args.show)
        return
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
