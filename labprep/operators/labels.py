"""Class labels.

Two label systems exist and never mix:

* data-dependent catalog labels: ``label_str = starting_material + material`` and ``label``
  its 0-based rank among the pool's distinct classes in code-point order;
* fixed paired-dataset codes: position of a route or final material in a fixed vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def class_string(df: DataFrame) -> DataFrame:
    return df.withColumn("label_str", F.concat(F.col("starting_material"), F.col("material")))


def class_dictionary(pool: DataFrame) -> DataFrame:
    """``(label_str, label)`` for the pool's distinct classes, ranked in code-point order.

    The class table has one row per class, so ranking it in one task is cheap; its size
    follows the class vocabulary, not the number of images.
    """
    classes = class_string(pool).select("label_str").distinct()
    return classes.select("label_str", (F.row_number().over(Window.orderBy("label_str")) - 1)
                          .cast("long").alias("label"))


def encode_labels(pool: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Pool rows with ``label_str`` and ``label``.

    The class table is broadcast after a count shows it is small: a shuffle join on a key
    with few values would send every row of a class to one task.
    """
    from labprep.operators.joins import maybe_broadcast

    dictionary = class_dictionary(pool) if dictionary is None else dictionary
    return class_string(pool).join(maybe_broadcast(dictionary), "label_str", "inner")


def vocabulary_table(spark: SparkSession, names: list[str], name_col: str, label_col: str) -> DataFrame:
    """A fixed vocabulary as a ``(name, label)`` table, label = position in the list."""
    schema = T.StructType([T.StructField(name_col, T.StringType(), False),
                           T.StructField(label_col, T.LongType(), False)])
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], schema)


def fixed_code(c: str, names: list[str]):
    """0-based position of ``c`` in a fixed list (exact, case-sensitive); NULL when absent."""
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col(c)).cast("long") - 1
