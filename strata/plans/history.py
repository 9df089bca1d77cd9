"""Jobs over batch histories: latest batch ids, change logs and reason lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.batches import latest_batch_ids, previous_batch
from strata.operators.dedup import union_distinct
from strata.sources.files import read_table

LABEL = "execution_ts"

# Batch-labelled landing tables whose latest batch is reported.
LANDING_TABLES = ("invoice_landing", "credit_note_landing", "credit_line_landing", "student_contracts")


def latest_batch_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``table_name, latest_batch`` for each landing table."""
    return latest_batch_ids({t: read_table(spark, tables_dir, t) for t in LANDING_TABLES}, LABEL)


def snapshot_changes(landing: DataFrame, keys: tuple[str, ...] = ("COD_FILIAL", "DocEntry"), ignore: tuple[str, ...] = (LABEL, "UpdateDate")) -> DataFrame:
    """Documents inserted, updated or deleted between the two latest batches.

    Exact repeats count once. A document is updated when any column outside
    ``ignore`` differs (NULL equals NULL). Unchanged documents are absent.
    ``DocStatus``, ``CANCELED`` and ``DocTotal`` come from the newer batch, or
    from the older one for deleted documents; ``old_total`` is the older total.
    """
    label = F.col(LABEL).cast("string")
    newest = landing.select(label.alias("b")).agg(F.max("b")).scalar()
    older = previous_batch(landing, LABEL)
    compared = [c for c in landing.columns if c not in ignore and c not in keys]

    def side(batch, prefix: str) -> DataFrame:
        # Partitioned by document first: the de-duplication and the join then
        # share one shuffle (exact repeats are rare, so little is lost by not
        # reducing them before it).
        rows = landing.where(label == batch).select(*keys, *compared).repartition(*keys).distinct()
        return rows.select(*keys, *[F.col(c).alias(f"{prefix}{c}") for c in compared], F.lit(True).alias(f"{prefix}__here"))

    new, old = side(newest, "n_"), side(older, "o_")
    joined = new.join(old, list(keys), "full")
    same = None
    for c in compared:
        term = F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
        same = term if same is None else same & term
    in_new, in_old = F.col("n___here").isNotNull(), F.col("o___here").isNotNull()
    change = (
        F.when(in_new & ~in_old, F.lit("INSERTED"))
        .when(in_old & ~in_new, F.lit("DELETED"))
        .when(~same, F.lit("UPDATED"))
    )

    def pick(c: str):
        return F.when(in_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))

    return joined.select(
        *keys,
        change.alias("change"),
        pick("DocStatus").alias("DocStatus"),
        pick("CANCELED").alias("CANCELED"),
        pick("DocTotal").alias("DocTotal"),
        F.col("o_DocTotal").alias("old_total"),
    ).where(F.col("change").isNotNull())


def snapshot_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_changes(read_table(spark, tables_dir, "invoice_landing"))


def reason_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (person, reason) pairs of unpaid enrolments and credits over debt."""
    unpaid = read_table(spark, tables_dir, "unpaid_enrolment").select(
        F.col("COD_RA_IMNP").alias("person"), F.col("DSC_MOTIVO_MNP").alias("reason")
    )
    credit = read_table(spark, tables_dir, "credit_over_debt").select(
        F.col("COD_RA_ICMD").alias("person"), F.col("STA_COBRANCA_CMD").alias("reason")
    )
    return union_distinct(unpaid, credit)


def invoice_history(landing: DataFrame, keys=("COD_FILIAL", "DocEntry"), ignore=("UpdateDate",)) -> DataFrame:
    """One row per version of each document, from all batches of a landing table.

    A version lasts over consecutive batches in which no column changes but those
    in ``ignore``. ``valid_from`` is its first batch and ``valid_to`` the next batch
    after it, NULL while it is current. A document that vanishes ends its version,
    and starts a new one when it returns. Each document's few batches are ordered
    by themselves, so no key gathers more rows than there are batches.
    """
    compared = [c for c in landing.columns if c not in ignore and c != LABEL]
    ids = landing.select(LABEL).distinct()
    every = Window.orderBy(LABEL)  # one row for each batch
    batches = ids.select(LABEL, F.row_number().over(every).alias("batch"), F.lead(LABEL).over(every).alias("next_id"))
    rows = landing.select(*compared, LABEL).distinct().join(batches, LABEL)
    document = Window.partitionBy(*keys).orderBy("batch")
    state = F.struct(*compared)
    goes_on = (F.lag("batch").over(document) == F.col("batch") - 1) & F.lag(state).over(document).eqNullSafe(state)
    marked = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("starts").over(document))
    last = F.row_number().over(Window.partitionBy(*keys, "version").orderBy(F.col("batch").desc()))
    first_id = F.min(LABEL).over(Window.partitionBy(*keys, "version"))
    versions = marked.withColumn("last", last).withColumn("valid_from", first_id).where("last = 1")
    return versions.select(*compared, "valid_from", F.col("next_id").alias("valid_to"))


def invoice_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all invoices in the landing table."""
    return invoice_history(read_table(spark, tables_dir, "invoice_landing"))
