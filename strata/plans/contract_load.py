"""Contract batches loaded into typed columns, with a quarantine for doubtful rows.

The extract holds dates and amounts as text in a few known layouts. These are
repaired. A row with any other text in such a column, or that contradicts another
row of its contract, goes to the quarantine as it came, with the reasons, so that
no value is lost and each batch can be completed by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sinks import write_batch

CONTRACT = "COD_CONTRATO"
LABEL = "execution_ts"
PROBLEMS = "problems"


def _date(text: Column) -> Column:
    """dd/MM/yyyy or yyyy-MM-dd, if the calendar has that day; else NULL."""
    day_first = F.when(text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"), F.try_to_date(text, "dd/MM/yyyy"))
    year_first = F.when(text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(day_first, year_first)


def _amount(text: Column) -> Column:
    """1000, 1000.35, 196,28 or 1.000,78 as decimal(19,2); NULL for other texts and for amounts too large."""
    with_point = F.when(text.rlike(r"\A[0-9]+(\.[0-9]{1,2})?\z"), text)
    with_comma = F.when(
        text.rlike(r"\A([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{1,2}\z"), F.translate(text, ",.", ".")
    )
    return F.coalesce(with_point, with_comma).try_cast("decimal(19,2)")


def _time(text: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, if there is such a time; else NULL."""
    whole = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(whole, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


# Text columns that get a type: what a text that does not fit is called, and how it is read.
TYPED = {
    "DAT_NASCIMENTO": ("birth date", _date),
    "VLR_MENSALIDADE": ("fee", _amount),
    "DAT_ATUALIZACAO": ("update time", _time),
}
CONFLICT = "conflict"


def typed(rows: DataFrame) -> DataFrame:
    """The rows with typed columns; texts that do not fit, and empty ones, become NULL."""
    return rows.withColumns({c: read(F.col(c)) for c, (_, read) in TYPED.items()})


def checked(rows: DataFrame) -> DataFrame:
    """The distinct rows, as they are, with their ``problems``.

    ``conflict`` marks a contract with several different rows. Rows are counted by
    contract and joined to the count, so a contract with very many rows is not gathered.
    """
    distinct = rows.distinct()
    disputed = distinct.groupBy(F.col(CONTRACT).alias("disputed")).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    unfit = [
        F.when((F.col(c) != "") & read(F.col(c)).isNull(), F.lit(name)) for c, (name, read) in TYPED.items()
    ]
    found = F.array(*unfit, F.when(F.col("disputed").isNotNull(), F.lit(CONFLICT)))
    joined = distinct.join(disputed, F.col(CONTRACT) == F.col("disputed"), "left")
    return joined.select(*rows.columns, F.filter(found, lambda p: p.isNotNull()).alias(PROBLEMS))


def load_contracts(landing: DataFrame, batch: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load one batch; returns its rows from both tables, typed, with their problems.

    Good rows go to ``table_path`` in typed columns, the others to ``quarantine_path``
    with their original texts. A rerun replaces its own batch in both.
    """
    spark = landing.sparkSession
    rows = checked(landing.where(F.col(LABEL) == batch))
    is_good = F.size(PROBLEMS) == 0
    good, doubtful = typed(rows.where(is_good)).drop(PROBLEMS), rows.where(~is_good)
    write_batch(good, table_path, LABEL, batch)
    write_batch(doubtful, quarantine_path, LABEL, batch)

    def stored(path: str, like: DataFrame) -> DataFrame:
        return spark.read.schema(like.schema).parquet(path).where(F.col(LABEL) == batch).select(*like.columns)

    no_problems = F.array().cast("array<string>").alias(PROBLEMS)
    return stored(table_path, good).select("*", no_problems).unionByName(typed(stored(quarantine_path, doubtful)))
