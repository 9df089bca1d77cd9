"""Lookups brought to the grain of current contracts, and contracts reduced to persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.batches import latest_snapshot
from strata.operators.dedup import dedup_cascade
from strata.operators.joins import match_lookup, rekey_lookup
from strata.operators.ordering import asc, desc
from strata.sources.files import read_table


def _current_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(read_table(spark, tables_dir, "student_contracts"), "execution_ts")


def bureau_actions_of_contracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-bureau actions whose contract is a current one."""
    actions = read_table(spark, tables_dir, "bureau_actions")
    columns = ["COD_CONTRATO_NEGATIVADO", "NOM_ACAO"]
    return match_lookup(_current_contracts(spark, tables_dir), actions, [("COD_CONTRATO", columns[0])], columns)


def enrolment_reasons_by_contract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current contract with every distinct unpaid-enrolment reason of its person.

    Both sides are made distinct first, so repeated rows do not multiply.
    """
    contracts = _current_contracts(spark, tables_dir).select("COD_CONTRATO", "COD_CPFCGC_PES").distinct()
    reasons = read_table(spark, tables_dir, "unpaid_enrolment").select("COD_RA_IMNP", "DSC_MOTIVO_MNP").distinct()
    found = rekey_lookup(contracts, reasons, ("COD_CPFCGC_PES", "COD_RA_IMNP"), "COD_CONTRATO", ["DSC_MOTIVO_MNP"])
    return found.select(F.col("COD_CONTRATO").alias("COD_CONTRATO_MAT"), F.col("DSC_MOTIVO_MNP").alias("DSC_MOTIVO_MAT")).distinct()


def one_contract_per_person_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest row of each contract, then each person's first contract."""
    newest = [desc("execution_ts"), desc("DAT_ATUALIZACAO"), desc("CLS_SITUACAO_CONTRATO_ALUNO")]
    contracts = read_table(spark, tables_dir, "student_contracts")
    return dedup_cascade(contracts, [["COD_CONTRATO"], ["COD_CPFCGC_PES"]], orders=[newest, [asc("COD_CONTRATO")]])
