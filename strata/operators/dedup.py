"""De-duplication and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.operators.ordering import Order, pick_first


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order] = ()) -> DataFrame:
    """One row per key (NULL keys form one group), chosen by ``order``.

    Ties after ``order`` go to the row whose values, in column order, sort first,
    so reruns choose the same row. Skew-safe: see ``ordering.pick_first``.
    """
    return pick_first(df, keys, order)


def dedup_cascade(
    df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    order: Sequence[Order] = (),
    orders: Sequence[Sequence[Order]] | None = None,
) -> DataFrame:
    """``dedup_by_key`` once per key set, in order; the grain changes each time.

    ``orders`` gives each step its own order; without it all steps use ``order``.
    """
    for keys, step_order in zip(key_sets, orders or [order] * len(key_sets), strict=True):
        df = dedup_by_key(df, keys, step_order)
    return df


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union by column name, then remove whole-row duplicates (NULL equals NULL)."""
    if not dfs:
        raise ValueError("union_distinct needs at least one DataFrame")
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out.distinct()
