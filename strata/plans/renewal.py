"""Renewal dimension: this year's re-enrolment tuition titles and their cycle.

Titles are filtered to monthly fees of re-enrolment in the year of ``as_of``
(an argument, never the clock), tagged with their source system by the prefix
of the origin contract code, and joined to the renewal cycle of that system.
The cycle table has one row per source system, so it is broadcast; it does not
grow with the titles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rules import classify_prefix_expr
from strata.functions.text import period_label
from strata.operators.batches import filter_current_period
from strata.operators.joins import join_derived_key
from strata.sources.files import read_table

TITLE_COLUMNS = (
    "COD_TITULO",
    "COD_CONTRATO_ORI",
    "NOM_NATUREZA_TITULO",
    "IND_NATUREZA_REMATRICULA",
    "NUM_ANO_COMPETENCIA",
    "NUM_MES_COMPETENCIA",
    "DAT_VENCIMENTO",
    "VLR_TITULO",
    "VLR_PAGO",
    "DAT_PAGAMENTO",
)

# Source systems, recognised by the case-sensitive prefix of the origin contract code.
SYSTEM_PREFIXES = (("OLIMPO", "OLIMPO"), ("COLABORAR", "COLABORAR"))

# Title filters of the renewal dimension.
RENEWAL_FILTER = {"NOM_NATUREZA_TITULO": "MENSALIDADE", "IND_NATUREZA_REMATRICULA": "S"}

# Renewal cycles: (NOM_CICLO, NOM_SISTEMA, NUM_ANO, NUM_SEMESTRE, DAT_INICIO_REMAT).
DEFAULT_CYCLES = (
    ("OLIMPO", "OLIMPO", 2024, 2, dt.date(2024, 6, 1)),
    ("COLABORAR", "COLABORAR", 2024, 2, dt.date(2024, 7, 1)),
)
DEFAULT_AS_OF = dt.date(2024, 6, 30)

CYCLE_SCHEMA = "NOM_CICLO string, NOM_SISTEMA string, NUM_ANO int, NUM_SEMESTRE int, DAT_INICIO_REMAT date"


def cycles_table(spark: SparkSession, cycles: Sequence[tuple] = DEFAULT_CYCLES) -> DataFrame:
    return spark.createDataFrame(list(cycles), CYCLE_SCHEMA)


def renewal_dimension(titles: DataFrame, cycles: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per kept title: its ten columns, ``SISTEMA`` and ``NOM_CICLO``."""
    kept = filter_current_period(titles.select(*TITLE_COLUMNS), RENEWAL_FILTER, "NUM_ANO_COMPETENCIA", as_of)
    system = classify_prefix_expr("COD_CONTRATO_ORI", SYSTEM_PREFIXES, "")
    tagged = kept.select("*", system.alias("SISTEMA"))
    joined = join_derived_key(
        tagged, cycles, tagged["SISTEMA"], "NOM_CICLO", drop=["NOM_SISTEMA", "NUM_ANO", "NUM_SEMESTRE", "DAT_INICIO_REMAT"]
    )
    return joined.select(*TITLE_COLUMNS, "SISTEMA", "NOM_CICLO")


def renewal_dimension_job(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return renewal_dimension(read_table(spark, tables_dir, "tuition_titles"), cycles_table(spark), as_of)


def title_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``COD_TITULO`` and its ``year/MM`` competence period."""
    titles = read_table(spark, tables_dir, "tuition_titles")
    return period_label(titles, "NUM_ANO_COMPETENCIA", "NUM_MES_COMPETENCIA", "PERIODO").select("COD_TITULO", "PERIODO")
