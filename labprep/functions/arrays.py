"""Helpers for array expressions.

Spark inlines a projected column into every place that uses it, including the body of a
lambda, where it is then evaluated once per array element. ``let`` binds a value as the
argument of a one-element ``transform`` instead, so it is evaluated once per row and the
lambda body refers to a cheap variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once per row."""
    return F.get(F.transform(F.array(value), body), 0)
