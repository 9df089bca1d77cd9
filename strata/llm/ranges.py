"""Numbering rows by sorted boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def part_of(key: Column, bounds: list[Column], low: int = 0) -> Column:
    """How many of the ascending ``bounds`` are at or below a key: a binary search as one expression."""
    if not bounds:
        return F.lit(low)
    middle = len(bounds) // 2
    return F.when(key < bounds[middle], part_of(key, bounds[:middle], low)).otherwise(
        part_of(key, bounds[middle + 1 :], low + middle + 1)
    )
