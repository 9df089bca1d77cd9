"""Batches taken out of a keyed table, and files that two filters can skip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.batch_merges import BATCH, _split, merge_batch, withdraw_batches
from strata.operators.layout import write_two_way

NAME = "t_withdrawn.items"
BATCHES = {"b1": [(1, "a1", 0), (2, "a2", 0), (None, "n", 0)], "b2": [(2, "b2", 0), (3, "b3", 0), (3, "b3 newer", 1)], "b3": [(1, "c1", 0), (3, "c3", 0)]}


def state(spark):
    return {r.k: (r.v, r[BATCH]) for r in spark.table(NAME).collect()}


def test_withdrawn_batches_leave_no_trace(spark, scratch_dir):
    def merge(batch, rows=None):
        merge_batch(spark, NAME, scratch_dir, rows or spark.createDataFrame(BATCHES[batch], "k int, v string, t int"), ["k"], ["t"], batch)

    for batch in ("b1", "b3", "b2"):  # a late batch does not replace newer rows
        merge(batch)
    full = {1: ("c1", "b3"), 2: ("b2", "b2"), 3: ("c3", "b3"), None: ("n", "b1")}
    assert state(spark) == full and spark.table(NAME).count() == 4
    broken = spark.createDataFrame([(9, "x", 0)], "k int, v string, t int").withColumn("v", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        merge("b4", broken)
    assert state(spark) == full
    withdraw_batches(spark, NAME, scratch_dir, ["k"], ["b3"])
    assert state(spark) == {1: ("a1", "b1"), 2: ("b2", "b2"), 3: ("b3 newer", "b2"), None: ("n", "b1")}
    for _ in range(2):
        withdraw_batches(spark, NAME, scratch_dir, ["k"], ["b2"])
        assert state(spark) == {1: ("a1", "b1"), 2: ("a2", "b1"), None: ("n", "b1")}


def test_whole_rows_are_picked_by_the_smaller_set_of_keys(spark):
    # Too many keys to broadcast are listed, and few are not: no row needs to be shuffled.
    rows = spark.range(20000).select(F.col("id").alias("k"), F.concat(F.lit("row "), "id").alias("v"))
    listed = spark.range(19990).select(F.col("id").alias("k"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")
    try:
        for inside, expected in ((True, 19990), (False, 10)):
            found = _split(rows, listed, ["k"], inside)
            assert found.count() == expected and found.where((F.col("k") < 19990) != inside).isEmpty()
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set(limit, before)


def test_either_filter_touches_few_files(spark, scratch_dir, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/invoice_landing.parquet")
    write_two_way(rows, scratch_dir, "DocDate", "CardCode")
    stored = spark.read.parquet(scratch_dir)
    assert stored.exceptAll(rows).isEmpty() and stored.count() == rows.count()
    files = stored.groupBy(F.col("_metadata.file_name").alias("f")).agg(
        F.count("*").alias("n"), F.min("CardCode").alias("c0"), F.max("CardCode").alias("c1"), F.min(F.to_date("DocDate")).alias("d0"), F.max(F.to_date("DocDate")).alias("d1")
    ).toPandas()
    assert files.n.max() <= files.n.sum() / 32
    for column, low, high in (("CardCode", "c0", "c1"), (F.to_date("DocDate"), "d0", "d1")):
        rare = [r[0] for r in rows.groupBy(column).count().where(F.col("count") <= files.n.sum() / 100).collect()]
        assert sum(((files[low] <= v) & (files[high] >= v)).mean() for v in rare) <= 0.3 * len(rare)
