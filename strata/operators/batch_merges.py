"""A keyed table that remembers its batches, so that a faulty one can be taken out again.

Every merged batch is kept under its own label, reduced to one row per key. The
table itself holds, for each key, the row of the latest batch that has it, and is
switched to its new rows in one step: a run that fails leaves the former table
readable, and repeating it completes it.

Which rows stay and which are replaced is settled on the keys alone. Whole rows are
then picked by the smaller set of keys, those wanted or those not, so that they
seldom have to be shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.catalog import switch_table
from strata.operators.merge import _same_keys
from strata.operators.ordering import desc, pick_first
from strata.operators.sinks import write_batch
from strata.session import work_path

BATCH = "merged_batch"


def merge_batch(
    spark: SparkSession, name: str, path: str, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str], batch: str
) -> None:
    """Merge a batch into the table ``name``, whose files lie under ``path``.

    The batch is reduced to one row per key (greatest ``order_by``), which
    replaces the stored one unless that came with a later batch. Merging a batch
    again replaces its former content, but does not take back keys it has lost.
    """
    rows = pick_first(changes, keys, [desc(c) for c in order_by])
    write_batch(rows, f"{path}/batches", BATCH, batch)
    schema = changes.withColumn(BATCH, F.lit("")).schema
    _renew(spark, name, path, schema, keys, changes.select(*keys), batch)


def withdraw_batches(spark: SparkSession, name: str, path: str, keys: Sequence[str], batches: Sequence[str]) -> None:
    """Bring the table to the state it would have if the given batches had never been merged.

    Only keys whose row came with one of them change: they get the row of the
    latest other batch, or go if there is none. Order and repetition do not matter.
    """
    table = spark.table(name)
    for batch in batches:
        write_batch(table.drop(BATCH).where(F.lit(False)), f"{path}/batches", BATCH, batch)
    _renew(spark, name, path, table.schema, keys, table.where(F.col(BATCH).isin(*batches)).select(*keys), "")


def _stored_keys(rows: DataFrame) -> DataFrame:
    """Keys written to the shared work folder and read back, so that Spark knows how few they are."""
    path = work_path(rows.sparkSession, "keys")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _split(rows: DataFrame, listed: DataFrame, keys: Sequence[str], inside: bool) -> DataFrame:
    """The rows whose key is among the listed ones (``inside``), or the other rows."""
    own = rows.select(*keys)
    others = _stored_keys(own.join(listed, _same_keys(own, listed, keys), "left_anti"))
    fewer, kind = (others, not inside) if others.count() < listed.count() else (listed, inside)
    return rows.join(fewer, _same_keys(rows, fewer, keys), "left_semi" if kind else "left_anti")


def _renew(spark: SparkSession, name: str, path: str, schema, keys: Sequence[str], touched: DataFrame, since: str) -> None:
    """Give the touched keys the row of the latest stored batch from ``since`` on."""
    touched = _stored_keys(touched.distinct())
    kept = spark.read.schema(schema).parquet(f"{path}/batches").where(F.col(BATCH) >= since)
    held = kept.select(*keys, BATCH)
    latest = _stored_keys(held.join(touched, _same_keys(held, touched, keys), "left_semi").groupBy(*keys).agg(F.max(BATCH).alias(BATCH)))
    parts = []
    for (batch,) in latest.select(BATCH).distinct().orderBy(BATCH).collect():  # a handful of batches
        parts.append(_split(kept.where(F.col(BATCH) == batch), latest.where(F.col(BATCH) == batch).select(*keys), keys, inside=True))
    if spark.catalog.tableExists(name):
        parts.append(_split(spark.table(name), touched, keys, inside=False))
    rows = reduce(DataFrame.unionByName, parts) if parts else kept.where(F.lit(False))
    switch_table(rows.select(*schema.names), name, f"{path}/current")
