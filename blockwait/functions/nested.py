"""Helpers for struct and array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, struct


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(values: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply ``transform`` to each array element and sum the results."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + transform(x))
