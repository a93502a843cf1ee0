"""Name tokens and header texts as comparable values: hours, pixels, percent and dates.

A token of any other form than the one described gives NULL. Letter case does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hours in each unit of time that names use.
HOURS_IN_UNIT = {"h": 1, "hr": 1, "d": 24, "wk": 168}
_NUMBER = "([0-9]+(?:[.][0-9]+)?)"


def _part(token: Column, pattern: str, group: int) -> Column:
    """A group of a pattern that the whole token matches, else NULL."""
    return F.nullif(F.regexp_extract(token, f"(?i)^{pattern}$", group), F.lit(""))


def hours(token: Column) -> Column:
    """A time such as ``0.5hr`` or ``2wk`` in hours."""
    pattern = f"{_NUMBER}({'|'.join(HOURS_IN_UNIT)})"
    factor = F.create_map(*[F.lit(x) for unit in HOURS_IN_UNIT.items() for x in unit])
    return _part(token, pattern, 1).cast("double") * factor[F.lower(_part(token, pattern, 2))]


def pixel_size(token: Column, side: int) -> Column:
    """Width (side 1) or height (side 2) from ``1024x943``."""
    return _part(token, "([0-9]+)x([0-9]+)", side).try_cast("int")


def percent_humidity(token: Column) -> Column:
    """The number before ``RH``."""
    return _part(token, f"{_NUMBER}RH", 1).cast("double")


def without_dot(token: Column) -> Column:
    """The token without one final dot, which names ending in ``.tiff`` leave behind."""
    return F.regexp_replace(token, r"[.]\z", "")


def _date(text: Column, pattern: str, iso: str) -> Column:
    return F.when(text.rlike(f"^{pattern}\\z"), F.regexp_replace(text, pattern, iso)).try_cast("date")


def compact_date(token: Column) -> Column:
    """``20210704`` as a date, NULL unless the calendar has it."""
    return _date(token, "(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3")


def slashed_date(text: Column) -> Column:
    """``07/04/2021``, month first, as a date, NULL unless the calendar has it."""
    return _date(text, "([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})", "$3-$1-$2")
