"""Billing flow: landing snapshots to typed integration tables to a business fact.

Landing tables hold one full copy of each ERP table per batch. Integration
keeps the latest copy typed to a fixed column contract; the business fact joins
current invoices to the credit notes whose lines return them.

Scale notes: the latest batch is chosen by a scalar subquery, which over a
partitioned landing folder becomes a partition filter (only one batch is read);
the fact joins on (branch, document) keys, so the skewed branch column never
forms a join key on its own; no side is broadcast unless AQE measures it small.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.batches import latest_snapshot
from strata.operators.catalog import register_table
from strata.operators.columns import conform
from strata.operators.sinks import write_batch, write_partitions
from strata.sources.files import read_table, scan_batch, scan_latest_batch

LABEL = "execution_ts"


def _same_name(spec: str) -> list[tuple[str, str, str]]:
    out = []
    for item in re.split(r",(?![^()]*\))", spec):
        name, type_name = item.strip().split(" ", 1)
        out.append((name, name, type_name.strip()))
    return out


# Integration contract of invoice headers: column and type, in order.
INVOICE_CONTRACT = _same_name(
    "COD_FILIAL string, DocEntry int, Serial int, DocStatus string, DocNum int, CANCELED string,"
    " DocTotal decimal(19,6), DocDate timestamp, CardCode string, CardName string, TaxDate timestamp,"
    " Installmnt smallint, SlpCode int, ShipToCode string, CtlAccount string, U_statuscob string,"
    " U_ObsCompl string, TransID int, DocDueDate timestamp, DraftKey int, U_addedIDContrato string,"
    " ObjType string, Status_Cobranca string, SeriesStr string, execution_ts string"
)

# Integration contract of credit-note headers.
CREDIT_NOTE_CONTRACT = _same_name(
    "COD_FILIAL string, DocEntry int, DocNum int, DocType string, CANCELED string, DocStatus string,"
    " InvntSttus string, Transfered string, ObjType string, DocDate timestamp, DocDueDate timestamp,"
    " CardCode string, CardName string, Address string, DocCur string, DocRate decimal(19,6),"
    " DocTotal decimal(19,6), DocTotalFC decimal(19,6), PaidToDate decimal(19,6), PaidFC decimal(19,6),"
    " Comments string, JrnlMemo string, TransId int, ReceiptNum int, GroupNum smallint, DocTime smallint,"
    " execution_ts string"
)

# Integration contract of credit-note lines.
CREDIT_LINE_CONTRACT = _same_name(
    "COD_FILIAL string, DocEntry int, BaseEntry int, BaseType int, execution_ts string"
)

CONTRACTS = {
    "invoice": INVOICE_CONTRACT,
    "credit_note": CREDIT_NOTE_CONTRACT,
    "credit_line": CREDIT_LINE_CONTRACT,
}

FACT_COLUMNS = (
    "COD_FILIAL",
    "InvoiceDocEntry",
    "InvoiceDocNum",
    "InvoiceDocDate",
    "CardCode",
    "InvoiceTotal",
    "InvoiceCanceled",
    "CreditDocEntry",
    "CreditDocNum",
    "CreditDocDate",
    "CreditTotal",
    "CreditCanceled",
    LABEL,
)


def snapshot(landing: DataFrame, kind: str) -> DataFrame:
    """Rows of the latest batch typed to the integration contract of ``kind``.

    Exact repeats are kept; values that do not fit their type become NULL.
    """
    return conform(latest_snapshot(landing, LABEL), CONTRACTS[kind])


def invoice_snapshot(landing: DataFrame) -> DataFrame:
    return snapshot(landing, "invoice")


def credit_note_snapshot(landing: DataFrame) -> DataFrame:
    return snapshot(landing, "credit_note")


def credit_line_snapshot(landing: DataFrame) -> DataFrame:
    return snapshot(landing, "credit_line")


def billing_fact(invoices: DataFrame, lines: DataFrame, notes: DataFrame, run_id: str) -> DataFrame:
    """Each invoice with the credit notes whose lines return it.

    Inputs are integration snapshots. Exact repeats are removed, lines are made
    distinct on their four data columns. An invoice matches a line on branch,
    ``DocEntry = BaseEntry`` and ``ObjType`` (as an integer) ``= BaseType``;
    a line matches its note on branch and ``DocEntry``. Invoices without lines
    keep one row with NULL credit columns.
    """
    i = invoices.select("COD_FILIAL", "DocEntry", "DocNum", "DocDate", "CardCode", "DocTotal", "CANCELED", "ObjType")
    line = lines.select("COD_FILIAL", "DocEntry", "BaseEntry", "BaseType")
    n = notes.select("COD_FILIAL", "DocEntry", "DocNum", "DocDate", "DocTotal", "CANCELED").distinct()

    i = i.select(
        F.col("COD_FILIAL"),
        F.col("DocEntry").alias("InvoiceDocEntry"),
        F.col("DocNum").alias("InvoiceDocNum"),
        F.col("DocDate").alias("InvoiceDocDate"),
        F.col("CardCode"),
        F.col("DocTotal").alias("InvoiceTotal"),
        F.col("CANCELED").alias("InvoiceCanceled"),
        F.trim(F.col("ObjType")).try_cast("int").alias("__objtype"),
    )
    line = line.select(
        F.col("COD_FILIAL").alias("__l_filial"),
        F.col("DocEntry").alias("CreditDocEntry"),
        F.col("BaseEntry").alias("__base_entry"),
        F.col("BaseType").alias("__base_type"),
    )
    n = n.select(
        F.col("COD_FILIAL").alias("__n_filial"),
        F.col("DocEntry").alias("__n_entry"),
        F.col("DocNum").alias("CreditDocNum"),
        F.col("DocDate").alias("CreditDocDate"),
        F.col("DocTotal").alias("CreditTotal"),
        F.col("CANCELED").alias("CreditCanceled"),
    )
    # Each side is partitioned by its join keys before de-duplication, so that
    # the de-duplication and the join share one shuffle.
    i = i.repartition("COD_FILIAL", "InvoiceDocEntry", "__objtype").distinct()
    line = line.repartition("__l_filial", "__base_entry", "__base_type").distinct()
    with_lines = i.join(
        line,
        (F.col("COD_FILIAL") == F.col("__l_filial"))
        & (F.col("InvoiceDocEntry") == F.col("__base_entry"))
        & (F.col("__objtype") == F.col("__base_type")),
        "left",
    )
    with_notes = with_lines.join(
        n,
        (F.col("__l_filial") == F.col("__n_filial")) & (F.col("CreditDocEntry") == F.col("__n_entry")),
        "left",
    )
    return with_notes.select(*[c for c in FACT_COLUMNS if c != LABEL], F.lit(run_id).alias(LABEL))


def snapshot_job(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return snapshot(read_table(spark, tables_dir, f"{kind}_landing"), kind)


def invoice_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current invoice headers of the landing table in ``tables_dir``."""
    return snapshot_job(spark, tables_dir, "invoice")


def credit_note_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current credit-note headers of the landing table in ``tables_dir``."""
    return snapshot_job(spark, tables_dir, "credit_note")


def credit_line_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current credit-note lines of the landing table in ``tables_dir``."""
    return snapshot_job(spark, tables_dir, "credit_line")


# Run id that stamps the billing fact when it is built from the stored tables.
DEFAULT_FACT_RUN = "20240306T020000"


def billing_fact_job(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_FACT_RUN) -> DataFrame:
    """The billing fact over the latest batch of each landing table."""
    return billing_fact(
        invoice_snapshot_job(spark, tables_dir),
        credit_line_snapshot_job(spark, tables_dir),
        credit_note_snapshot_job(spark, tables_dir),
        run_id,
    )


def write_snapshot_batch(
    spark: SparkSession,
    result: DataFrame,
    integration_root: str,
    kind: str,
    batch: str,
    table_name: str | None = None,
) -> None:
    """Write a snapshot as batch ``batch`` of its integration folder and register it."""
    path = f"{integration_root.rstrip('/')}/{kind}"
    write_batch(result, path, LABEL, batch)
    register_table(spark, table_name, path, result.schema, [LABEL], new_partitions=[{LABEL: batch}])


def integrate_batch(
    spark: SparkSession,
    landing_root: str,
    integration_root: str,
    kind: str,
    batch: str,
    table_name: str | None = None,
) -> DataFrame:
    """Type landing batch ``batch`` of ``kind`` into its integration folder.

    Reads only that batch folder, so earlier batches are never listed.
    """
    landing = scan_batch(spark, f"{landing_root.rstrip('/')}/{kind}", LABEL, batch)
    result = conform(landing, CONTRACTS[kind])
    write_snapshot_batch(spark, result, integration_root, kind, batch, table_name)
    return scan_batch(spark, f"{integration_root.rstrip('/')}/{kind}", LABEL, batch)


def build_fact_batch(
    spark: SparkSession,
    integration_root: str,
    business_root: str,
    batch: str,
    table_name: str | None = None,
) -> DataFrame:
    """Build the fact from integration batch ``batch`` of each input and publish it."""
    root = integration_root.rstrip("/")
    fact = billing_fact(
        scan_batch(spark, f"{root}/invoice", LABEL, batch),
        scan_batch(spark, f"{root}/credit_line", LABEL, batch),
        scan_batch(spark, f"{root}/credit_note", LABEL, batch),
        batch,
    )
    path = f"{business_root.rstrip('/')}/billing_fact"
    write_batch(fact, path, LABEL, batch)
    register_table(spark, table_name, path, fact.schema, [LABEL], new_partitions=[{LABEL: batch}])
    return scan_batch(spark, path, LABEL, batch)


def run_billing_batch(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    roots: Mapping[str, str],
    batch: str,
    databases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Land the three ERP tables as batch ``batch``, type them, build the fact.

    ``sources`` maps ``invoice``, ``credit_note`` and ``credit_line`` to source
    tables (a JDBC read in production); ``roots`` names the ``landing``,
    ``integration`` and ``business`` folders. Each stage reads only what the
    previous one wrote, and a rerun replaces batch ``batch`` in every layer.
    """
    dbs = dict(databases or {})
    for kind, source in sources.items():
        write_batch(source, f"{roots['landing'].rstrip('/')}/{kind}", LABEL, batch)
    for kind in sources:
        table = f"{dbs['integration']}.{kind}" if "integration" in dbs else None
        integrate_batch(spark, roots["landing"], roots["integration"], kind, batch, table)
    fact_table = f"{dbs['business']}.billing_fact" if "business" in dbs else None
    return build_fact_batch(spark, roots["integration"], roots["business"], batch, fact_table)


def _integration_schema(kind: str) -> str:
    return ", ".join(f"{name} {type_name}" for _, name, type_name in CONTRACTS[kind])


def read_integration(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """All batches of an integration folder by its contract, so a folder without any row reads as empty."""
    return spark.read.schema(_integration_schema(kind)).parquet(path)


def current_integration(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The newest batch of an integration folder; no other batch is read."""
    return scan_latest_batch(spark, path, LABEL, _integration_schema(kind))


def publish_snapshot(
    spark: SparkSession,
    landing: DataFrame,
    integration_path: str,
    kind: str,
    table_name: str | None = None,
) -> DataFrame:
    """Type the latest landing batch B into its integration folder as batch B.

    The write replaces only the batch present in the rows (batch B), the table
    is registered with its partitions recovered, and batch B is returned as
    read back from the integration folder.
    """
    result = snapshot(landing, kind)
    write_partitions(result, integration_path, [LABEL])
    register_table(spark, table_name, integration_path, result.schema, [LABEL])
    return current_integration(spark, integration_path, kind).select(*result.columns)


def publish_fact_from_latest(
    spark: SparkSession,
    integration_root: str,
    business_path: str,
    run_id: str,
    table_name: str | None = None,
) -> DataFrame:
    """Build the fact from the latest batch of each integration input and publish it.

    Of each integration folder only the latest batch is listed and read.
    """
    root = integration_root.rstrip("/")
    current = {kind: current_integration(spark, f"{root}/{kind}", kind) for kind in ("invoice", "credit_line", "credit_note")}
    fact = billing_fact(current["invoice"], current["credit_line"], current["credit_note"], run_id)
    write_batch(fact, business_path, LABEL, run_id)
    register_table(spark, table_name, business_path, fact.schema, [LABEL], new_partitions=[{LABEL: run_id}])
    return scan_batch(spark, business_path, LABEL, run_id)
