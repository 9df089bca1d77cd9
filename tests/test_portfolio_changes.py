"""The portfolio updated in place, its change report, and the collection worklist."""

from __future__ import annotations

import uuid

from conftest import assert_same_rows

from strata.operators.catalog import table_replace
from strata.operators.ordering import asc, desc, number_rows
from strata.plans.worklist import WORKLIST_SQL, collection_worklist_job

OLD, NEW = "20240301T030000", "20240305T030000"


def test_tables_are_replaced_in_a_second_catalog(spark):
    catalog = f"embedded_{uuid.uuid4().hex[:8]}"
    spark.conf.set(f"spark.sql.catalog.{catalog}", "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    spark.conf.set(f"spark.sql.catalog.{catalog}.url", f"jdbc:derby:memory:{catalog};create=true")
    spark.conf.set(f"spark.sql.catalog.{catalog}.driver", "org.apache.derby.jdbc.EmbeddedDriver")
    table_replace(spark.range(3), f"{catalog}.business.persons")
    table_replace(spark.createDataFrame([("a", 1)], "k string, v int"), f"{catalog}.business.persons")
    assert [tuple(r) for r in spark.table(f"{catalog}.business.persons").collect()] == [("a", 1)]


def test_worklist_equals_its_statement(spark, sf_dir, duck):
    assert_same_rows(collection_worklist_job(spark, sf_dir), duck, WORKLIST_SQL)


def test_rows_are_numbered_over_all_tasks(spark):
    rows = spark.range(0, 5000, numPartitions=7).selectExpr("id", "id % 10 AS g")
    found = number_rows(rows, [desc("g"), asc("id")], "place").collect()
    expected = sorted(((i % 10, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    assert [(r.place, r.g, r.id) for r in sorted(found)] == [(n, g, i) for n, (g, i) in enumerate(expected, 1)]
    assert number_rows(rows.where("id < 0"), [asc("id")], "place").collect() == []
