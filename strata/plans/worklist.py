"""Worklist of the collection team: who owes overdue tuition, largest debt first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.batches import latest_snapshot
from strata.operators.ordering import asc, desc, number_rows
from strata.plans.portfolio import CONTRACT, PERSON, STATUS_IN_COLLECTION, collection_portfolio_job
from strata.sources.files import read_table
from strata.sqlfiles import sql_text

SHOWN = ("DSC_CLUSTER_PMA", "DSC_CD_STATUS_COBRANCA", "DSC_NEGATIVADO_SERASA", "DSC_NEGATIVADO_BOA_VISTA")
AS_OF = dt.date(2024, 3, 5)

# The list of 2024-03-05 over the raw tables.
WORKLIST_SQL = sql_text(__file__, "collection_worklist").replace("{portfolio}", sql_text(__file__, "collection_portfolio"))


def overdue_by_person(titles: DataFrame, contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """``titles``, ``overdue_amount`` and ``oldest_due`` of each person with overdue titles.

    A title is overdue if it fell due before ``as_of`` and was not paid by then. It
    belongs to the contract named by the digits that end its source key. A contract
    that several persons share counts for the smallest document alone, so no title
    counts twice. Titles are summed by contract before they meet any person.
    """
    day = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    unpaid = F.col("DAT_PAGAMENTO").isNull() | (F.col("DAT_PAGAMENTO") >= day)
    by_contract = (
        titles.where((F.col("DAT_VENCIMENTO") < day) & unpaid)
        .withColumn("of contract", F.regexp_extract("COD_CONTRATO_ORI", r"([0-9]+)\z", 1))
        .where(F.col("of contract") != "")
        .groupBy("of contract")
        .agg(F.count("*").alias("titles"), F.sum("VLR_TITULO").alias("overdue_amount"), F.min("DAT_VENCIMENTO").alias("oldest_due"))
    )
    owners = contracts.groupBy(CONTRACT).agg(F.min(PERSON).alias(PERSON))
    return (
        by_contract.join(owners, F.col("of contract") == F.col(CONTRACT))
        .groupBy(PERSON)
        .agg(
            F.sum("titles").alias("titles"),
            F.sum("overdue_amount").cast("decimal(38,6)").alias("overdue_amount"),
            F.min("oldest_due").cast("timestamp_ntz").alias("oldest_due"),
        )
    )


def collection_worklist(portfolio: DataFrame, overdue: DataFrame) -> DataFrame:
    """Persons in collection with overdue titles, numbered by debt, ties by document."""
    in_collection = portfolio.where(F.col("DSC_SITUACAO_COBRANCA") == STATUS_IN_COLLECTION).select(PERSON, *SHOWN)
    listed = overdue.join(in_collection, PERSON).select(PERSON, "titles", "overdue_amount", "oldest_due", *SHOWN)
    return number_rows(listed, [desc("overdue_amount"), asc(PERSON)], "place")


def collection_worklist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worklist of 2024-03-05 over the stored tables."""
    contracts = latest_snapshot(read_table(spark, tables_dir, "student_contracts"), "execution_ts")
    overdue = overdue_by_person(read_table(spark, tables_dir, "tuition_titles"), contracts, AS_OF)
    return collection_worklist(collection_portfolio_job(spark, tables_dir), overdue)
