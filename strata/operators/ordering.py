"""Sort keys and skew-safe "one row per key" selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize


@dataclass(frozen=True)
class Order:
    """One sort criterion: column name, direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def sort_column(order: Order) -> Column:
    """The sort expression of one criterion."""
    c = F.col(order.column)
    if order.descending:
        return c.desc_nulls_last() if order.nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if order.nulls_last else c.asc_nulls_first()


def pick_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    tie_break_all: bool = True,
) -> DataFrame:
    """One row per distinct ``keys`` value: the first row by ``order``.

    NULL keys form one group. With ``tie_break_all`` rows still tied after
    ``order`` are ordered by all columns in column order (ascending, NULLs last),
    so the result is deterministic. Columns and their order are unchanged.

    Spark keeps only each task's first row per key before the shuffle, so a hot
    key costs one row per task.
    """
    number = "row number of key"
    criteria = list(order) + ([asc(c) for c in df.columns] if tie_break_all else [])
    within = Window.partitionBy(*keys).orderBy(*[sort_column(o) for o in criteria])
    return df.withColumn(number, F.row_number().over(within)).where(F.col(number) == 1).drop(number)


def first_values(
    df: DataFrame,
    key: str,
    values: Sequence[str],
) -> DataFrame:
    """Reduce a lookup to one row per key: the values that sort first.

    Values compare in listed order, ascending, NULLs last, text by code point.
    Rows with a NULL key are dropped since a NULL key never matches in a join.
    """
    reduced = pick_first(
        df.select(key, *values).where(F.col(key).isNotNull()),
        [key],
        [asc(v) for v in values],
        tie_break_all=False,
    )
    return reduced


def number_rows(df: DataFrame, order: Sequence[Order], name: str) -> DataFrame:
    """``df`` with a first column ``name``: each row's place from 1, without gaps.

    The rows are sorted over all tasks and counted per task; no task sees them all.
    ``order`` must leave no ties, or tied rows take their places in any order. The
    sorted rows are checkpointed, so a repeated task cannot deal other places.
    """
    sorted_rows = df.orderBy(*[sort_column(o) for o in order]).withColumn("row id", F.monotonically_increasing_id())
    # A row id is the number of its task, shifted by 33 bits, and its place in it.
    task, place = F.shiftright("row id", 33), F.col("row id").bitwiseAND((1 << 33) - 1)
    rows = materialize(sorted_rows).withColumns({"task": task, "place in task": place})
    counts = rows.groupBy("task").agg(F.count("*").alias("n"))  # one row per task
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("task", before.alias("rows before"))
    return rows.join(F.broadcast(offsets), "task").select(
        (F.col("rows before") + F.col("place in task") + 1).alias(name), *[F.col(f"`{c}`") for c in df.columns]
    )
