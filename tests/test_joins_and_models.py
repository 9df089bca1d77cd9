"""Lookup joins, cascaded de-duplication, evolving merges and SQL models on rows built here."""

from strata.operators.catalog import sql_model
from strata.operators.dedup import dedup_cascade
from strata.operators.ordering import asc

# Made-up contracts (contract, person) and lookups.
CONTRACTS = [("c1", "p1"), ("c2", "p1"), ("c3", "p2"), ("c4", None)]


def _contracts(spark):
    return spark.createDataFrame(CONTRACTS, "contract string, person string")


def test_dedup_cascade_changes_the_grain(spark):
    df = spark.createDataFrame([("c2", "p1", "b"), ("c1", "p1", "a"), ("c1", "p1", "z"), ("c3", "p2", "c")], "contract string, person string, v string")
    out = dedup_cascade(df, [["contract"], ["person"]], [asc("contract"), asc("v")])
    assert sorted(tuple(r) for r in out.collect()) == [("c1", "p1", "a"), ("c3", "p2", "c")]


def test_sql_models_in_order(spark):
    spark.createDataFrame([(1, 10), (2, 20), (2, 5)], "id int, amount int").createOrReplaceTempView("model_source")
    sql_model(spark, "stg_model", "SELECT id, amount FROM model_source WHERE amount > 6", "view")
    mart = sql_model(spark, "mart_model", "SELECT id, sum(amount) AS total FROM stg_model GROUP BY id", "view")
    assert sorted(tuple(r) for r in mart.collect()) == [(1, 10), (2, 20)]
