"""File-name fields of micrographs.

A micrograph's name carries 19 ``_``-separated tokens (material, magnification, ...).
Names are dirty: the impurity concentration is often missing, some materials are split
into two tokens (``Alpha_UO3``), and units are written many ways. The functions here parse
and clean those tokens with native Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.presets import (MATERIAL_ALIASES, MIN_NAME_TOKENS, NAME_FIELDS, NUMBER_RUN_PATTERN,
                             STARTING_MATERIAL_ALIASES)
from labprep.sources.files import base_name


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(path: Column | str) -> Column:
    """Base name without its last four characters (whatever they are), split on ``_``."""
    name = base_name(_col(path))
    stem = F.substring(name, F.lit(1), F.greatest(F.length(name) - 4, F.lit(0)))
    return F.split(stem, "_", -1)


def repaired_tokens(tokens: Column) -> Column:
    """Apply the two token repairs, in order.

    1. If token 12 is neither ``NA`` nor ``8wtpct``, a missing concentration is assumed and
       ``NA`` is inserted at position 12.
    2. If token 0 is ``am`` or ``alpha`` (any case), it is merged into the next token as a
       lowercase prefix.
    Only meaningful for names with at least 13 tokens.
    """
    t12 = F.get(tokens, 12)
    step1 = F.when(t12.isin("NA", "8wtpct"), tokens).otherwise(F.array_insert(tokens, 13, F.lit("NA")))
    head = F.lower(F.get(step1, 0))
    merged = F.concat(F.array(F.concat(head, F.get(step1, 1))), F.slice(step1, 3, F.size(step1)))
    return F.when(head.isin("am", "alpha"), merged).otherwise(step1)


def name_is_parseable(path: Column | str) -> Column:
    """A name needs at least 13 tokens to be parsed."""
    return F.size(raw_tokens(path)) >= MIN_NAME_TOKENS


def with_name_fields(df: DataFrame, path: str = "path") -> DataFrame:
    """Add the 19 raw name fields (``NAME_FIELDS``); missing ones are ``NA``, extra tokens ignored.

    The token array is built once per row and shared by the field projections.
    """
    staged = df.withColumn("__tokens", repaired_tokens(raw_tokens(path)))
    fields = [F.coalesce(F.get(F.col("__tokens"), i), F.lit("NA")).alias(name)
              for i, name in enumerate(NAME_FIELDS)]
    return staged.select(*[c for c in df.columns if c not in NAME_FIELDS], *fields)


def strip_units(c: Column | str) -> Column:
    """``NA`` stays; otherwise every number run, left to right, joined by ``.`` (``25kx`` -> ``25``)."""
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(NUMBER_RUN_PATTERN), 0)
    return F.when(c == "NA", F.lit("NA")).otherwise(F.array_join(runs, "."))


def _alias_map(aliases: dict[str, list[str]]) -> Column:
    pairs = []
    for canonical, names in aliases.items():
        for name in names:
            pairs += [F.lit(name), F.lit(canonical)]
    return F.create_map(*pairs)


def canonical_material(c: Column | str) -> Column:
    """Canonical material name for a known alias; anything else passes through unchanged."""
    c = _col(c)
    return F.coalesce(F.try_element_at(_alias_map(MATERIAL_ALIASES), c), c)


def canonical_starting_material(c: Column | str) -> Column:
    """Canonical starting-material name for a known alias; anything else passes through."""
    c = _col(c)
    return F.coalesce(F.try_element_at(_alias_map(STARTING_MATERIAL_ALIASES), c), c)


def normalize_particle(c: Column | str) -> Column:
    """``part`` plus a letter for particle numbers 0..26 (``Particle1`` -> ``parta``), else the rest."""
    rest = F.replace(F.replace(F.lower(_col(c)), F.lit("particle"), F.lit("")), F.lit("part"), F.lit(""))
    number = rest.try_cast("int")
    small = rest.rlike("^[0-9]+$") & (number <= 26)
    return F.concat(F.lit("part"), F.when(small, F.char(number + 96)).otherwise(rest))


def normalize_replicate(c: Column | str) -> Column:
    """Lowercase, ``replicate`` -> ``rep``, and a ``rep`` prefix unless ``rep`` already occurs."""
    low = F.replace(F.lower(_col(c)), F.lit("replicate"), F.lit("rep"))
    return F.when(low.contains("rep"), low).otherwise(F.concat(F.lit("rep"), low))


def hfw_from_name(c: Column | str) -> Column:
    """The name's field-width token as a number of micrometres, NULL when not a number."""
    return strip_units(c).try_cast("double")
