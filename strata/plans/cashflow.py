"""Cash-flow views of tuition titles: a monthly mart and receivables aging.

A staging view gives each title its due and payment months; the mart sums, per
month, the amount falling due, the amount received and the amount still open.
Both are SQL models kept beside this module (``models/``) and materialised in
order, the staging model as a view and the mart as a view or a table.

Receivables aging groups the unpaid titles of each source system by how long
they are overdue on a given date, for collection planning. The invoice forecast
sums the open invoices of the latest billing snapshot by branch and due month.
The inflow forecast applies past payment rates to the unpaid titles. Settlements
and partner statements bring billing documents and receipts together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rules import classify_prefix_expr
from strata.operators.batches import latest_snapshot
from strata.operators.catalog import sql_model
from strata.sources.files import read_table

MODELS = Path(__file__).parent / "models"


def cash_flow_mart(spark: SparkSession, titles: DataFrame, mart_name: str = "mart_cash_flow", path: str | None = None) -> DataFrame:
    """Run the staging and mart models over ``titles``; returns the mart.

    The mart is a table stored at ``path``, or a view when no path is given.
    """
    titles.createOrReplaceTempView("cash_flow_titles")
    sql_model(spark, "stg_title_receipts", (MODELS / "stg_title_receipts.sql").read_text(encoding="utf-8"), "view")
    return sql_model(spark, mart_name, (MODELS / "mart_cash_flow.sql").read_text(encoding="utf-8"), "table" if path else "view", path)


def cash_flow_mart_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return cash_flow_mart(spark, read_table(spark, tables_dir, "tuition_titles"), path=path)


# Overdue buckets: (label, largest number of days overdue), in order; the last is open-ended.
AGING_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180), (">180", None))
NOT_DUE = "A VENCER"
AGING_AS_OF = dt.date(2024, 6, 30)


def receivables_aging(titles: DataFrame, as_of: dt.date, prefixes) -> DataFrame:
    """Unpaid titles per source system and overdue bucket on ``as_of``.

    A title is open when it has no payment date; its open amount is its value
    less any amount paid. Titles due after ``as_of`` fall in the not-due bucket.
    Columns: SISTEMA, bucket, titles, open_amount.
    """
    open_titles = titles.where(F.col("DAT_PAGAMENTO").isNull())
    days = F.datediff(F.lit(as_of), F.to_date("DAT_VENCIMENTO"))
    bucket = F.when(days <= 0, F.lit(NOT_DUE))
    for label, upper in AGING_BUCKETS:
        bucket = bucket.when(days <= upper, F.lit(label)) if upper is not None else bucket.otherwise(F.lit(label))
    amount = F.col("VLR_TITULO") - F.coalesce(F.col("VLR_PAGO"), F.lit(0).cast("decimal(19,6)"))
    tagged = open_titles.select(
        classify_prefix_expr("COD_CONTRATO_ORI", prefixes, "").alias("SISTEMA"),
        bucket.alias("bucket"),
        amount.alias("open_amount"),
    )
    return tagged.groupBy("SISTEMA", "bucket").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("open_amount").alias("open_amount")
    )


def receivables_aging_job(spark: SparkSession, tables_dir: str, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    from strata.plans.renewal import SYSTEM_PREFIXES

    return receivables_aging(read_table(spark, tables_dir, "tuition_titles"), as_of, SYSTEM_PREFIXES)


def open_invoice_forecast(invoices: DataFrame) -> DataFrame:
    """Open invoices of the latest snapshot per branch and due month.

    Open means status ``O`` and not cancelled; exact repeats count once.
    Columns: COD_FILIAL, due_month (yyyy-MM), open_invoices, open_total.
    """
    from strata.operators.batches import latest_snapshot

    current = latest_snapshot(invoices, "execution_ts").select(
        "COD_FILIAL", "DocEntry", "DocStatus", "CANCELED", "DocDueDate", "DocTotal"
    )
    # Exact repeats of a document count once.
    open_rows = current.where((F.col("DocStatus") == "O") & (F.col("CANCELED") == "N")).distinct()
    monthly = open_rows.select(
        "COD_FILIAL", F.date_format("DocDueDate", "yyyy-MM").alias("due_month"), "DocTotal"
    )
    return monthly.groupBy("COD_FILIAL", "due_month").agg(
        F.count(F.lit(1)).alias("open_invoices"), F.sum("DocTotal").alias("open_total")
    )


def open_invoice_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_invoice_forecast(read_table(spark, tables_dir, "invoice_landing"))


def invoice_aging(landing: DataFrame, receipts: DataFrame, as_of: str) -> DataFrame:
    """Open invoice amounts per branch and overdue bucket at the end of day ``as_of`` (yyyy-MM-dd).

    Invoices come from the landing batch that was current then and count with
    what their receipts up to that day leave open. Exact repeats count once;
    overpaid invoices offset nothing.
    """
    day = F.lit(as_of).cast("date")
    seen = landing.where(F.substring("execution_ts", 1, 8) <= F.date_format(day, "yyyyMMdd"))
    invoices = latest_snapshot(seen, "execution_ts").where("DocStatus = 'O' and CANCELED = 'N'").distinct()
    received = (
        receipts.where("Canceled = 'N'").where(F.to_date("PayDate") <= day).distinct()
        .groupBy("COD_FILIAL", F.col("BaseEntry").alias("DocEntry")).agg(F.sum("SumApplied").alias("received"))
    )
    unpaid = F.col("DocTotal") - F.coalesce("received", F.lit(0))
    late = F.datediff(day, F.to_date("DocDueDate"))
    bucket = F.when(late.isNull(), "no due date").when(late < 0, "not due")
    for most, name in ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")):
        bucket = bucket.when(late <= most, name)
    rows = invoices.join(received, ["COD_FILIAL", "DocEntry"], "left").select("COD_FILIAL", bucket.otherwise("over 180").alias("bucket"), unpaid.alias("open"))
    totals = rows.where("open > 0").groupBy("COD_FILIAL", "bucket").agg(F.count("*").alias("invoices"), F.sum("open").alias("open_amount"))
    return totals.withColumn("open_amount", F.col("open_amount").cast("decimal(38,6)"))


def invoice_aging_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-03") -> DataFrame:
    """Receivables aging of billing documents on a given day."""
    return invoice_aging(read_table(spark, tables_dir, "invoice_landing"), read_table(spark, tables_dir, "invoice_receipts"), as_of)


def invoice_settlement(landing: DataFrame, receipts: DataFrame) -> DataFrame:
    """What each invoice was billed, has received and still owes, and the money that fits no invoice.

    Receipts without an invoice give a row per unknown document, and one per
    branch for money on account, so the received amounts add up to all receipts.
    """
    keys = ["COD_FILIAL", "DocEntry"]
    invoices = latest_snapshot(landing, "execution_ts").distinct().select(*keys, "DocStatus", "CANCELED", "DocTotal", F.lit(True).alias("billed"))
    paid = receipts.where("Canceled = 'N'").distinct().groupBy("COD_FILIAL", F.col("BaseEntry").alias("DocEntry"))
    paid = paid.agg(F.sum("SumApplied").alias("sum"), F.max("PayDate").alias("last_paid"), F.lit(True).alias("paid"))
    received = F.coalesce("sum", F.lit(0)).cast("decimal(38,6)")
    left = F.col("DocTotal") - F.coalesce("sum", F.lit(0))
    settlement = (
        F.when(F.col("billed").isNull(), "NO INVOICE").when(F.col("paid").isNull(), "UNPAID")
        .when(left == 0, "PAID").when(left < 0, "OVERPAID").otherwise("PARTIAL")
    )
    return invoices.join(paid, keys, "full").select(
        *keys, "DocStatus", "CANCELED", "DocTotal", received.alias("received"), "last_paid",
        left.cast("decimal(38,6)").alias("open_amount"), settlement.alias("settlement"),
    )


def invoice_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts reconciled with the current invoices."""
    return invoice_settlement(read_table(spark, tables_dir, "invoice_landing"), read_table(spark, tables_dir, "invoice_receipts"))


def _month(day: Column) -> Column:
    """The calendar month as a running number."""
    return F.year(day) * 12 + F.month(day)


def cash_inflow_forecast(titles: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Expected cash from the titles unpaid at ``as_of``, per due month, for the coming months.

    A title's age is the number of months since its due month. Past titles give,
    for each age, the share of those still unpaid that were paid at that age; an
    unpaid title is paid at these rates from ``as_of`` on. An age that no title
    has reached has rate 0. Titles are counted by month first, so all later steps
    work on a few rows for each pair of due and payment month.
    """
    now = as_of.year * 12 + as_of.month
    settled = F.when(F.col("DAT_PAGAMENTO") < F.lit(as_of), _month(F.col("DAT_PAGAMENTO")))
    counts = titles.groupBy(F.trunc("DAT_VENCIMENTO", "month").alias("due_month"), settled.alias("paid")).agg(
        F.count("*").alias("titles"), F.sum("VLR_TITULO").alias("amount")
    )
    aged = counts.select("titles", (F.col("paid") - _month(F.col("due_month"))).alias("paid_age"), (F.lit(now - 1) - _month(F.col("due_month"))).alias("age_now"))
    # Each group was at risk from the earliest age at which anything was paid until its payment or as_of.
    first_age, last_age = aged.agg(F.min("paid_age")).scalar(), F.least("paid_age", "age_now")
    at_risk = aged.withColumn("first_age", first_age).where(F.col("first_age") <= last_age)
    ages = at_risk.withColumn("age", F.explode(F.sequence("first_age", last_age)))
    paid_then = F.sum(F.when(F.col("paid_age") == F.col("age"), F.col("titles")).otherwise(0))
    rates = ages.groupBy("age").agg((paid_then / F.sum("titles")).alias("rate"))

    unpaid = counts.where("paid is null").select("due_month", F.col("amount").cast("decimal(38,6)").alias("open_amount"))
    ahead = unpaid.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    ahead = ahead.withColumn("age", F.lit(now) + F.col("ahead") - _month(F.col("due_month")))
    rated = ahead.join(rates, "age", "left").withColumn("rate", F.coalesce("rate", F.lit(0.0)))
    earlier = Window.partitionBy("due_month").orderBy("ahead").rowsBetween(Window.unboundedPreceding, -1)
    still_open = F.coalesce(F.product(1 - F.col("rate")).over(earlier), F.lit(1.0))
    return rated.select(
        F.add_months(F.trunc(F.lit(as_of), "month"), F.col("ahead")).alias("forecast_month"), "due_month", "open_amount",
        (F.col("open_amount").cast("double") * F.col("rate") * still_open).alias("expected_inflow"),
    )


def cash_inflow_forecast_job(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Six months of expected cash from unpaid tuition titles."""
    return cash_inflow_forecast(read_table(spark, tables_dir, "tuition_titles"), as_of)


# Kinds of statement entries, in the order in which they count within a moment.
STATEMENT_KINDS = ("INVOICE", "CREDIT NOTE", "RECEIPT")


def partner_statement(invoices: DataFrame, credit_notes: DataFrame, receipts: DataFrame) -> DataFrame:
    """Invoices, credit notes and receipts of each partner in time order with a running balance.

    Documents come from the latest batch of each landing table; cancelled ones and
    exact repeats do not count. Each day is summed first: an entry's balance is the
    partner's total before that day plus the entries of the day up to it. So no task
    needs to hold all entries of one partner.
    """

    def documents(landing: DataFrame, kind: int, amount: Column) -> DataFrame:
        current = latest_snapshot(landing, "execution_ts").where("CANCELED = 'N'")
        return current.select("CardCode", F.col("DocDate").alias("entry_date"), F.lit(kind).alias("rank"), "COD_FILIAL", F.col("DocEntry").alias("doc_entry"), F.lit(0).alias("line_num"), amount.alias("amount"))

    received = receipts.where("Canceled = 'N'").select(
        "CardCode", F.col("PayDate").alias("entry_date"), F.lit(2).alias("rank"), "COD_FILIAL",
        F.col("RctEntry").alias("doc_entry"), F.col("LineNum").alias("line_num"), (-F.col("SumApplied")).alias("amount"),
    )
    documented = documents(invoices, 0, F.col("DocTotal")).unionByName(documents(credit_notes, 1, -F.col("DocTotal")))
    entries = documented.unionByName(received).distinct().withColumn("day", F.to_date("entry_date"))

    days = entries.groupBy("CardCode", "day").agg(F.sum("amount").alias("moved"))
    past = Window.partitionBy("CardCode").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(F.col("CardCode").alias("partner"), F.col("day").alias("date"), F.coalesce(F.sum("moved").over(past), F.lit(0)).alias("opening"))
    so_far = Window.partitionBy("CardCode", "day").orderBy("entry_date", "rank", "COD_FILIAL", "doc_entry", "line_num").rowsBetween(Window.unboundedPreceding, 0)
    balance = (F.col("opening") + F.sum("amount").over(so_far)).cast("decimal(38,6)")
    kind = F.element_at(F.array(*[F.lit(k) for k in STATEMENT_KINDS]), F.col("rank") + 1)
    same = F.col("CardCode").eqNullSafe(F.col("partner")) & F.col("day").eqNullSafe(F.col("date"))
    return entries.join(opening, same).select(
        "CardCode", "entry_date", kind.alias("kind"), "COD_FILIAL", "doc_entry", "line_num", "amount", balance.alias("balance")
    )


def partner_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account statements of all business partners."""
    tables = [read_table(spark, tables_dir, name) for name in ("invoice_landing", "credit_note_landing", "invoice_receipts")]
    return partner_statement(*tables)


def forecast_backtest(titles: DataFrame, days: Sequence[dt.date], months: int = 6) -> DataFrame:
    """What the cash forecast would have said on each day, against the money that then came in.

    A forecast knows no payment on or after its day. One row per day and forecast
    month; months without unpaid titles or payments have 0, and no relative error
    where nothing came in.
    """
    needed = titles.select("DAT_VENCIMENTO", "DAT_PAGAMENTO", "VLR_TITULO")

    def compared(day: dt.date) -> DataFrame:
        ahead = titles.sparkSession.range(months).select(F.add_months(F.trunc(F.lit(day), "month"), F.col("id").cast("int")).alias("forecast_month"))
        said = cash_inflow_forecast(needed, day, months).groupBy("forecast_month").agg(F.sum("expected_inflow").alias("said"))
        later = needed.where(F.col("DAT_PAGAMENTO") >= F.lit(day)).groupBy(F.trunc("DAT_PAGAMENTO", "month").alias("forecast_month"))
        came = later.agg(F.sum("VLR_TITULO").alias("came"))
        return ahead.join(said, "forecast_month", "left").join(came, "forecast_month", "left").select(F.lit(day).alias("as_of"), "forecast_month", "said", "came")

    expected, actual = F.coalesce("said", F.lit(0.0)), F.coalesce("came", F.lit(0)).cast("decimal(38,6)")
    error = F.when(actual != 0, (expected - actual.cast("double")) / actual.cast("double"))
    return reduce(DataFrame.unionByName, map(compared, days)).select(
        "as_of", "forecast_month", expected.alias("expected_inflow"), actual.alias("actual_inflow"), error.alias("relative_error")
    )


def forecast_backtest_job(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """The forecasts of the first day of every month of a year."""
    return forecast_backtest(read_table(spark, tables_dir, "tuition_titles"), [dt.date(year, month, 1) for month in range(1, 13)])
