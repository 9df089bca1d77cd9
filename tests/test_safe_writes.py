"""Keyed tables keep stored rows in odd cases: empty texts, NULL keys, booleans, unreadable files, repeated keys."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.functions.ciphers import cfb_encrypt, ctr_encrypt
from strata.operators.catalog import publish_table
from strata.operators.columns import batch_from_path
from strata.operators.sinks import file_manifest, write_batch
from strata.plans import billing, cashflow, history, lookups
from strata.sqlfiles import sql_text
from tests.conftest import assert_same_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batch_rerun_keeps_rows_with_an_empty_key(spark, scratch_dir):
    df = spark.createDataFrame([("", 1), ("a", 2)], "k string, v int")
    for _ in range(2):
        write_batch(df, f"{scratch_dir}/b", "run", "r1", ["k"])
    assert spark.read.parquet(f"{scratch_dir}/b").count() == 2


def test_manifest_paths_can_be_read_and_labels_found_at_any_level(spark, scratch_dir):
    df = spark.createDataFrame([("A B", 1), ("c%d", 2)], "k string, v int")
    df.write.partitionBy("k").parquet(f"{scratch_dir}/m/run=b1")
    listed = [r.file_path for r in file_manifest(spark, f"{scratch_dir}/m/run=b1", f"{scratch_dir}/list").collect()]
    assert rows(spark.read.parquet(*listed).select("v")) == [(1,), (2,)]
    files = spark.read.schema("v int").option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/m")
    assert rows(batch_from_path(files, "run").select("run").distinct()) == [("b1",)]


@pytest.mark.parametrize("encrypt", [cfb_encrypt, ctr_encrypt])
def test_every_token_has_its_own_iv(spark, encrypt):
    tokens = spark.range(50).select(encrypt(F.concat(F.lit("value "), F.col("id") % 2), b"0123456789abcdef").alias("t"))
    ivs = {tuple(p for p in r.t.split("|")[1:]) for r in tokens.collect()}
    assert len(ivs) == 50


def test_empty_landing_tables_give_empty_snapshots_and_facts_without_notes(spark, sf_dir, scratch_dir):
    for kind in billing.CONTRACTS:
        landing = spark.read.parquet(f"{sf_dir}/{kind}_landing.parquet")
        landing = landing if kind == "invoice" else landing.where("false")
        out = billing.publish_snapshot(spark, landing, f"{scratch_dir}/int/{kind}", kind)
        assert (out.count() > 0) == (kind == "invoice")
    fact = billing.publish_fact_from_latest(spark, f"{scratch_dir}/int", f"{scratch_dir}/fact", "20240306T000000")
    assert fact.count() >= billing.read_integration(spark, f"{scratch_dir}/int/invoice", "invoice").distinct().count()


@pytest.mark.parametrize(
    "job, module, name",
    [
        (lookups.bureau_actions_of_contracts_job, lookups, "bureau_actions_of_contracts"),
        (lookups.enrolment_reasons_by_contract_job, lookups, "enrolment_reasons_by_contract"),
        (lookups.one_contract_per_person_job, lookups, "one_contract_per_person"),
        (cashflow.invoice_aging_job, cashflow, "invoice_aging"),
        (cashflow.invoice_settlement_job, cashflow, "invoice_settlement"),
        (history.invoice_history_job, history, "invoice_history"),
    ],
)
def test_jobs_match_their_statements(spark, sf_dir, duck, job, module, name):
    assert_same_rows(job(spark, sf_dir), duck, sql_text(module.__file__, name))


def test_publishing_a_wider_output_widens_its_table(spark, scratch_dir):
    path, name = f"{scratch_dir}/business/wider", "t_business.wider"
    publish_table(spark, spark.createDataFrame([(1,)], "a int"), path, name)
    publish_table(spark, spark.createDataFrame([(1, "x")], "a int, b string"), path, name)
    assert rows(spark.table(name)) == [(1, "x")]
