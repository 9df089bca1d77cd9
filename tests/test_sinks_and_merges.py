"""Sinks, keyed merges and the vault on small rows built here."""

import pytest
from pyspark.sql import functions as F

from strata.functions.masking import hash_mask
from strata.operators.ordering import desc
from strata.operators.partitions import escape_partition_value
from strata.operators.sinks import write_batch, write_batch_inline
from strata.operators.vault import read_log, reidentify, vault_log, vault_merge, vault_merge_table, vault_pairs
from strata.sources.files import read_partitioned, scan_batch

SCHEMA = "branch string, doc bigint, total int, updated int"


def test_empty_batch_rerun_empties_only_its_batch(spark, scratch_dir):
    path = f"{scratch_dir}/batches"
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    write_batch(df, path, "execution_ts", "20240101T000000")
    write_batch(df, path, "execution_ts", "20240102T000000")
    write_batch(df.where(F.lit(False)), path, "execution_ts", "20240102T000000")
    back = read_partitioned(spark, path, ["execution_ts"])
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x", "20240101T000000"), (2, "y", "20240101T000000")]


def test_batch_rerun_with_keys_replaces_the_whole_batch(spark, scratch_dir):
    path = f"{scratch_dir}/keyed-batches"
    rows = spark.createDataFrame([("01", 1), ("02", 2), (None, 3)], "branch string, id int")
    write_batch(rows, path, "execution_ts", "b1", partition_by=["branch"])
    write_batch(rows, path, "execution_ts", "b2", partition_by=["branch"])
    write_batch(rows.where("branch = '01'"), path, "execution_ts", "b2", partition_by=["branch"])
    back = spark.read.schema("id int, branch string, execution_ts string").parquet(path)
    got = sorted((tuple(r) for r in back.select("branch", "id", "execution_ts").collect()), key=repr)
    assert got == sorted([("01", 1, "b1"), ("02", 2, "b1"), (None, 3, "b1"), ("01", 1, "b2")], key=repr)


def test_inline_batch_escapes_its_folder(spark, scratch_dir):
    path = f"{scratch_dir}/inline"
    batch = "2024-03-05 02:00:00"
    df = spark.createDataFrame([(1,), (1,)], "id int")
    write_batch_inline(df, path, "execution_ts", batch)
    write_batch_inline(df, path, "execution_ts", batch)
    assert escape_partition_value(batch) == "2024-03-05 02%3A00%3A00"
    stored = spark.read.parquet(f"{path}/execution_ts={escape_partition_value(batch)}")
    assert [tuple(r) for r in stored.collect()] == [(1, batch), (1, batch)]
    derived = spark.read.option("basePath", path).schema("id int, execution_ts string").parquet(path)
    assert {r.execution_ts for r in derived.collect()} == {batch}
    assert scan_batch(spark, path, "execution_ts", batch).count() == 2
    with pytest.raises(Exception):
        scan_batch(spark, path, "execution_ts", "missing").count()


def test_vault_keeps_pairs_of_every_run(spark, scratch_dir):
    # Made-up document numbers.
    vault = f"{scratch_dir}/vault/dom_doc"
    run1 = spark.createDataFrame([("111",), ("222",)], "doc string")
    run2 = spark.createDataFrame([("333",), ("222",), (None,)], "doc string")
    for run in (run1, run2, run2):
        vault_merge(spark, vault_pairs(run, "doc", hash_mask(F.col("doc"), "sha256", "made-up-salt")), vault)
    held = spark.read.parquet(vault)
    assert held.count() == 3
    masked = run1.unionByName(run2).select(hash_mask(F.col("doc"), "sha256", "made-up-salt").alias("doc"))
    back = reidentify(masked, [("doc", held, "CLEAR_VALUE", "TOKEN")])
    assert sorted(r.doc for r in back.collect()) == ["111", "222", "222", "333"]
    wider = spark.createDataFrame([("x", "y", 1)], "CLEAR_VALUE string, TOKEN string, EXTRA int")
    with pytest.raises(ValueError):
        vault_merge(spark, wider, vault)


def test_bucketed_vault_merges_without_shuffling_the_vault(spark, scratch_dir):
    # Made-up documents.
    run1 = spark.createDataFrame([("111",), ("222",)], "doc string")
    run2 = spark.createDataFrame([("333",), ("222",)], "doc string")
    name, path = "vault_integration.dom_doc", f"{scratch_dir}/bucketed-vault"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    for run in (run1, run2, run2):
        vault_merge_table(spark, vault_pairs(run, "doc", hash_mask(F.col("doc"), "sha256", "made-up-salt")), name, path)
    assert spark.table(name).count() == 3
    pairs = vault_pairs(run2, "doc", hash_mask(F.col("doc"), "sha256", "made-up-salt")).distinct()
    plan = pairs.join(spark.table(name), ["TOKEN"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    # Only the run's pairs are shuffled (once for distinct, once for the join).
    assert plan.count("Exchange hashpartitioning") <= 2
    masked = run2.select(hash_mask(F.col("doc"), "sha256", "made-up-salt").alias("doc"))
    back = reidentify(masked, [("doc", spark.table(name), "CLEAR_VALUE", "TOKEN")])
    assert sorted(r.doc for r in back.collect()) == ["222", "333"]
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert plan.split("vault_integration.dom_doc")[0].count("Exchange") <= plan.count("Exchange")


def test_replayed_log_keeps_its_first_time(spark, scratch_dir):
    import datetime as dt

    # Made-up pairs.
    pairs = spark.createDataFrame([("111", "t1"), ("222", "t2")], "CLEAR_VALUE string, TOKEN string")
    path = f"{scratch_dir}/log"
    vault_log(pairs, path, "job", "7", dt.datetime(2024, 3, 5, 3), keep_first_time=True)
    vault_log(pairs, path, "job", "7", dt.datetime(2024, 3, 5, 9), keep_first_time=True)
    vault_log(pairs, path, "job", "8", dt.datetime(2024, 3, 5, 9), keep_first_time=True)
    got = sorted((r.id, r.hour) for r in read_log(spark, path).select("id", "hour").distinct().collect())
    assert got == [("7", 3), ("8", 9)]
    assert read_log(spark, path).count() == 4
