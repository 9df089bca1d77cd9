"""Personal data erased on request: from landing batches, a masked copy and its vault.

The landing batches come last. Until they are rewritten they still name the persons
to forget, so a run that failed can be repeated with the same request and ends in the
same state; a complete run repeated changes nothing. No step writes clear values of
forgotten persons anywhere, not even to the work folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.masking import hash_mask
from strata.operators.catalog import switch_table
from strata.operators.sinks import write_partitions
from strata.session import hidden_text
from strata.sources.files import read_partitioned

PERSON = "COD_CPFCGC_PES"
LABEL = "execution_ts"

# Columns of the contract extract that tell something about a person.
PERSONAL_COLUMNS = (PERSON, "NOM_ALUNO", "DSC_EMAIL", "NUM_TELEFONE", "DAT_NASCIMENTO", "DSC_ENDERECO", "DSC_DADOS_EXTRAS")


@dataclass(frozen=True)
class MaskedCopy:
    """A copy of the batches with salted SHA-256 tokens in ``columns``, and the vault table of their pairs."""

    path: str
    columns: Sequence[str]
    vault: str
    vault_path: str
    salt: str
    token: str = "TOKEN"


def persons_missing_from(landing: DataFrame, batch: str) -> DataFrame:
    """Every person who occurs in some batch, but not in ``batch``."""
    current = landing.where(F.col(LABEL) == batch).select(F.col(PERSON).alias("current")).distinct()
    return landing.select(PERSON).where(F.col(PERSON).isNotNull()).distinct().join(current, F.col(PERSON) == F.col("current"), "left_anti")


def _clear(spark: SparkSession, path: str, gone: DataFrame, columns: Sequence[str]) -> None:
    """Set ``columns`` to NULL in the rows whose person is in ``gone``; only batches with such rows are rewritten."""
    rows = read_partitioned(spark, path, [LABEL])
    is_gone = F.col(PERSON) == F.col("gone")
    batches = [r[0] for r in rows.join(gone, is_gone, "left_semi").select(LABEL).distinct().collect()]
    if not batches:
        return
    marked = rows.where(F.col(LABEL).isin(batches)).join(gone, is_gone, "left")
    kept = [F.when(F.col("gone").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns]
    write_partitions(marked.select(*kept), path, [LABEL])


def _drop_unused_pairs(spark: SparkSession, copy: MaskedCopy) -> None:
    """Keep the vault pairs whose token some row of the masked copy still has.

    The table switches between two folders, and the one it leaves keeps its former
    rows. So the pairs are written twice, after which neither folder has old ones.
    """
    for _ in range(2):
        masked = read_partitioned(spark, copy.path, [LABEL])
        used = masked.select(F.explode(F.array(*copy.columns)).alias("used")).distinct()
        switch_table(spark.table(copy.vault).join(used, F.col(copy.token) == F.col("used"), "left_semi"), copy.vault, copy.vault_path)


def forget_persons(spark: SparkSession, landing_path: str, persons: DataFrame, copy: MaskedCopy) -> None:
    """Erase ``persons`` (a column of person documents) from the landing batches, the masked copy and the vault.

    Rows stay, with NULL for what was personal. A name that a remaining person shares
    keeps its pair in the vault. ``persons`` may be computed from the landing batches.
    """
    gone = persons.select(F.col(PERSON).alias("gone")).where(F.col("gone").isNotNull()).distinct()
    tokens = gone.select(hash_mask(F.col("gone"), "sha256", hidden_text(spark, copy.salt)).alias("gone"))
    _clear(spark, copy.path, tokens, copy.columns)
    _drop_unused_pairs(spark, copy)
    _clear(spark, landing_path, gone, PERSONAL_COLUMNS)
