"""Batch history operators: latest batch, snapshot selection, partition filters.

Landing tables keep one full copy of the source per batch id. The current state
is the copy with the greatest id. It is selected with a scalar subquery rather
than by collecting the maximum to the driver, so the plan stays lazy and, over a
partitioned table, the subquery result becomes a runtime partition filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_batch_id(df: DataFrame, label: str) -> DataFrame:
    """One row, ``latest_batch``: the greatest label compared as text (NULL if empty)."""
    return df.agg(F.max(F.col(label).cast("string")).alias("latest_batch"))


def latest_batch_ids(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """``table_name, latest_batch`` for each named table."""
    parts = [
        latest_batch_id(df, label).select(F.lit(name).alias("table_name"), "latest_batch")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_snapshot(df: DataFrame, label: str) -> DataFrame:
    """All rows of the greatest batch; a table, not a key, is the unit.

    Documents missing from the latest batch vanish. Empty in, empty out.
    """
    newest = df.select(F.col(label).cast("string").alias(label)).agg(F.max(label)).scalar()
    return df.where(F.col(label).cast("string") == newest)


def previous_batch(df: DataFrame, label: str) -> Column:
    """Scalar subquery: the second greatest batch id."""
    ids = df.select(F.col(label).cast("string").alias("b"))
    newest = ids.agg(F.max("b")).scalar()
    return ids.where(F.col("b") < newest).agg(F.max("b")).scalar()


def partition_predicate(specs: Sequence[str], integer_keys: Sequence[str] = ()) -> Column:
    """Predicate for partition specs such as ``'year=2024/flag=S'``.

    Conditions within a spec are ANDed, specs are ORed. Keys listed in
    ``integer_keys`` compare as integers ('02025' means 2025); others compare as
    exact text. NULL matches nothing.
    """
    if not specs:
        raise ValueError("at least one partition spec is required")
    disjuncts: list[Column] = []
    for spec in specs:
        conjuncts: list[Column] = []
        for part in spec.strip("/").split("/"):
            key, sep, value = part.partition("=")
            if not sep or not key:
                raise ValueError(f"bad partition spec part {part!r}")
            if key in integer_keys:
                conjuncts.append(F.col(key) == F.lit(int(value)))
            else:
                conjuncts.append(F.col(key).cast("string") == F.lit(value))
        term = conjuncts[0]
        for c in conjuncts[1:]:
            term = term & c
        disjuncts.append(term)
    predicate = disjuncts[0]
    for d in disjuncts[1:]:
        predicate = predicate | d
    return predicate


def filter_partitions(df: DataFrame, specs: Sequence[str], integer_keys: Sequence[str] = ()) -> DataFrame:
    """Keep rows of the partitions named by ``specs``; prunes partition folders."""
    return df.where(partition_predicate(specs, integer_keys))


def filter_current_period(
    df: DataFrame,
    equals: Mapping[str, object],
    year_column: str,
    as_of: dt.date,
) -> DataFrame:
    """Equality tests ANDed with "year column is the year of ``as_of``".

    The date is an argument, never the clock, so reruns give the same rows.
    """
    predicate = F.col(year_column) == F.lit(as_of.year)
    for column, value in equals.items():
        predicate = predicate & (F.col(column) == F.lit(value))
    return df.where(predicate)
