"""Cash application: money that fits no invoice pays the same partner's open invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.batches import latest_snapshot
from strata.plans.cashflow import invoice_settlement
from strata.sources.files import read_table

KEYS = ["COD_FILIAL", "DocEntry"]


def _line_up(rows: DataFrame, day: Column, order: list, amount: str) -> DataFrame:
    """Where each amount ends when a partner's amounts are laid end to end in order.

    Days are summed first, so that a partner with many entries is not summed entry by entry in one task.
    """
    rows = rows.withColumn("day", day)
    days = rows.groupBy("CardCode", "day").agg(F.sum(amount).alias("moved"))
    past = Window.partitionBy("CardCode").orderBy(F.asc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("CardCode").alias("c"), F.col("day").alias("d"), F.coalesce(F.sum("moved").over(past), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("CardCode", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("within", F.sum(amount).over(so_far))
    same = (F.col("CardCode") == F.col("c")) & F.col("day").eqNullSafe(F.col("d"))
    return placed.join(days, same).withColumn("end", (F.col("before") + F.col("within")).cast("decimal(38,6)"))


def apply_money_on_account(landing: DataFrame, receipts: DataFrame) -> DataFrame:
    """What each receipt without an invoice pays on the partner's open invoices, oldest due first.

    A partner's money and open amounts are two lines cut at the end of each receipt
    and of each invoice; every piece between two cuts is money that moves from one
    receipt to one invoice, until one of the lines ends.
    """
    settled = invoice_settlement(landing, receipts).where("DocStatus = 'O' AND CANCELED = 'N' AND open_amount > 0")
    current = latest_snapshot(landing, "execution_ts").select(*KEYS, "CardCode", "DocDueDate").distinct()
    owed = _line_up(
        settled.select(*KEYS, "open_amount").join(current, KEYS), F.to_date("DocDueDate"),
        [F.asc_nulls_last("DocDueDate"), "COD_FILIAL", "DocEntry"], "open_amount",
    )
    known = latest_snapshot(landing, "execution_ts").select("COD_FILIAL", F.col("DocEntry").alias("BaseEntry")).distinct()
    free = receipts.where("Canceled = 'N' AND SumApplied > 0").distinct().join(known, ["COD_FILIAL", "BaseEntry"], "left_anti")
    money = _line_up(free, F.to_date("PayDate"), ["PayDate", "COD_FILIAL", "RctEntry", "LineNum"], "SumApplied")

    receipt = F.struct(F.col("COD_FILIAL").alias("receipt_branch"), "RctEntry", "LineNum").alias("receipt")
    invoice = F.struct(F.col("COD_FILIAL").alias("invoice_branch"), "DocEntry", "end").alias("invoice")
    cuts = money.select("CardCode", "end", receipt).unionByName(owed.select("CardCode", "end", invoice), allowMissingColumns=True)
    backwards = Window.partitionBy("CardCode").orderBy(F.desc("end"), F.col("receipt").isNull())
    seen = backwards.rowsBetween(Window.unboundedPreceding, 0)
    pieces = cuts.select(
        "CardCode", "end", F.last("receipt", True).over(seen).alias("r"), F.last("invoice", True).over(seen).alias("i"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).cast("decimal(38,6)").alias("applied"),
    ).where("r IS NOT NULL AND i IS NOT NULL AND applied > 0")
    return pieces.select(
        "CardCode", "r.receipt_branch", "r.RctEntry", "r.LineNum", "i.invoice_branch", "i.DocEntry", "applied",
        (F.col("i.end") - F.col("end")).cast("decimal(38,6)").alias("still_open"),
    )


def apply_money_on_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_money_on_account(read_table(spark, tables_dir, "invoice_landing"), read_table(spark, tables_dir, "invoice_receipts"))
