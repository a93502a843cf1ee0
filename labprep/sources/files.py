"""File listings.

Every source in this project is a *listing*: one row per file with the columns a Spark
``binaryFile`` reader yields (path, modificationTime, length, content). A listing can come
from a folder of real files or from a Parquet table holding the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])

OUTPUT_LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
])

SUBSET_FILTER_SCHEMA = T.StructType([
    T.StructField("subset", T.StringType(), False),
    T.StructField("subset_type", T.StringType(), False),
    T.StructField("val_fraction", T.DoubleType(), True),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("range_lo", T.StringType(), True),
    T.StructField("range_hi", T.StringType(), True),
    T.StructField("allowed", T.ArrayType(T.StringType()), True),
])

_TABLE_SCHEMAS = {
    "micrographs": LISTING_SCHEMA,
    "diffraction_files": LISTING_SCHEMA,
    "manifest_files": LISTING_SCHEMA,
    "signal_outputs": OUTPUT_LISTING_SCHEMA,
    "subset_filters": SUBSET_FILTER_SCHEMA,
}


def read_listing(spark: SparkSession, location: str, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """Read a listing: a Parquet table of listing rows, or a folder of files.

    A folder is read with ``binaryFile`` (not recursive, so ``dir`` rather than ``dir/*``),
    which skips empty files and names starting with ``_`` or ``.``.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(location)
    df = spark.read.format("binaryFile").load(location)
    return df.select([c.name for c in schema.fields])


def read_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file below ``folder``, with its path relative to the folder (``/p001/a.tif``).

    Read with the binary-file source, which leaves out names starting with ``_`` or ``.``. Stored results name
    relative paths, so they stay valid when the folder moves.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = (reader.option("pathGlobFilter", glob) if glob else reader).load(folder)
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/")
    return files.withColumn("path", F.substring("path", len(root) + 1, 1_000_000))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the project's input tables from a folder of ``<name>.parquet`` files."""
    schema = _TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def listed(files: DataFrame) -> Column:
    """Rows a binary-file reader would list: base name not starting with ``_`` or ``.``, length above 0."""
    name = base_name("path")
    return ~name.startswith("_") & ~name.startswith(".") & (F.col("length") > 0)


def list_source_files(files: DataFrame) -> DataFrame:
    """The entries of a source folder as a binary-file reader lists them, with name parts."""
    name = base_name("path")
    suffix = F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))
    return (files.where(listed(files))
            .select("path", name.alias("base_name"), suffix.alias("suffix"),
                    "length", "modificationTime"))
