"""Re-identification vault: (clear value, token) pairs per mask domain.

Two stores are kept. The log appends each run's distinct pairs under
``year/month/day/hour/job/id`` folders; replaying a run replaces its own folder.
The vault keeps every distinct pair of a domain across runs: a merge appends
only pairs it does not hold yet (an anti join), so earlier batches stay
re-identifiable and a replayed run adds nothing. A vault partitioned by job
lets each job's merge read and append only its own partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.masking import CIPHER_TYPES, Domain, hash_mask, mask_expr, validate_policy, with_pass_through
from strata.operators.merge import table_exists
from strata.operators.ordering import first_values
from strata.operators.partitions import escape_partition_value, partition_dir
from strata.session import hidden_text, materialize


def vault_pairs(
    df: DataFrame,
    clear: Column | str,
    token: Column | str,
    field_alias: str = "CLEAR_VALUE",
    mask_alias: str = "TOKEN",
) -> DataFrame:
    """Distinct (clear, token) pairs; NULL values are not kept."""
    c = F.col(clear) if isinstance(clear, str) else clear
    t = F.col(token) if isinstance(token, str) else token
    pairs = df.select(c.cast("string").alias(field_alias), t.cast("string").alias(mask_alias))
    return pairs.where(F.col(field_alias).isNotNull()).distinct()


LOG_LABELS = ("year", "month", "day", "hour")


def partition_dir_name(label: str, value: str) -> str:
    return f"{label}={escape_partition_value(value)}"


def vault_log(
    pairs: DataFrame,
    log_path: str,
    job: str,
    run_id: str,
    at: dt.datetime,
    labels: Sequence[str] = LOG_LABELS,
    id_label: str = "id",
    keep_first_time: bool = False,
) -> None:
    """Append a run's distinct pairs to the log under its time, job and run id.

    The folder of (time, job, id) is replaced, so replaying a run id adds no
    row and runs with other ids are untouched. ``labels`` renames the time
    parts; ``job`` is always the job column. With ``keep_first_time`` a run id
    already logged keeps the time of its first write, so a replay at a later
    hour replaces the same folder instead of adding one.
    """
    year, month, day, hour = labels
    if keep_first_time:
        at = _first_log_time(pairs.sparkSession, log_path, job, run_id, labels, id_label) or at
    stamped = pairs.distinct().select(
        "*",
        F.lit(at.year).alias(year),
        F.lit(at.month).alias(month),
        F.lit(at.day).alias(day),
        F.lit(at.hour).alias(hour),
        F.lit(job).alias("job"),
        F.lit(run_id).alias(id_label),
    )
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(year, month, day, hour, "job", id_label)
        .parquet(log_path)
    )


def _first_log_time(spark: SparkSession, log_path: str, job: str, run_id: str, labels: Sequence[str], id_label: str) -> dt.datetime | None:
    """The time under which ``run_id`` of ``job`` was logged, if it was (partition values only)."""
    pattern = "/".join([log_path.rstrip("/"), "*", "*", "*", "*", partition_dir_name("job", job), partition_dir_name(id_label, run_id)])
    try:
        logged = spark.read.option("basePath", log_path).parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    first = logged.select(*labels).distinct().orderBy(*labels).first()
    return dt.datetime(*[int(v) for v in first]) if first else None


def read_log(spark: SparkSession, log_path: str, id_label: str = "id") -> DataFrame:
    from strata.sources.files import read_partitioned

    return read_partitioned(spark, log_path, ["job", id_label])


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def vault_merge(spark: SparkSession, pairs: DataFrame, vault_path: str) -> DataFrame:
    """Add to the domain vault the pairs it does not hold yet; returns the vault.

    A vault whose schema differs from the pairs is an error. The vault is only
    ever appended to, never overwritten by the current run.
    """
    pairs = pairs.distinct()
    if not table_exists(spark, vault_path):
        pairs.write.mode("append").parquet(vault_path)
        return spark.read.parquet(vault_path)
    vault = spark.read.parquet(vault_path)
    if not _same_schema(vault.schema, pairs.schema):
        raise ValueError(
            f"vault schema {vault.schema.simpleString()} differs from pairs {pairs.schema.simpleString()}"
        )
    cond = [pairs[c].eqNullSafe(vault[c]) for c in pairs.columns]
    new = pairs.join(vault, cond, "left_anti")
    new.write.mode("append").parquet(vault_path)
    return spark.read.parquet(vault_path)


def vault_merge_table(
    spark: SparkSession,
    pairs: DataFrame,
    table_name: str,
    path: str,
    buckets: int | None = None,
) -> DataFrame:
    """``vault_merge`` into a catalog table bucketed by token.

    Within a domain a token identifies its pair (equal values get equal tokens;
    random tokens are unique), so the vault is keyed and bucketed by token. It
    grows with every distinct value ever masked; bucketed, the anti join that
    finds new pairs and the re-identification join shuffle only the run's rows:
    the vault side is read bucket by bucket without an exchange.
    Spark reuses the buckets when there are at least as many as shuffle
    partitions, so ``buckets`` defaults to the session's shuffle partitions at
    creation. Pairs whose token is NULL are not kept (nothing can be looked up
    by them).
    """
    columns = pairs.columns
    pairs = pairs.where(F.col(columns[1]).isNotNull()).distinct()
    if not spark.catalog.tableExists(table_name):
        database = table_name.rsplit(".", 1)[0] if "." in table_name else None
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        pairs.write.bucketBy(count, columns[1]).option("path", path).saveAsTable(table_name)
        return spark.table(table_name)
    vault = spark.table(table_name)
    if not _same_schema(vault.schema, pairs.schema):
        raise ValueError("vault schema differs from pairs")
    new = pairs.join(vault, [columns[1]], "left_anti")
    # insertInto keeps the table's bucketing; columns are in the table's order.
    new.select(*vault.columns).write.insertInto(table_name)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def vault_by_job(
    spark: SparkSession,
    pairs: DataFrame,
    vault_path: str,
    job: str,
    job_column: str = "JobName",
) -> DataFrame:
    """``vault_merge`` into the job's own partition of a job-partitioned vault."""
    pairs = pairs.distinct()
    job_dir = partition_dir(vault_path, job_column, job)
    if table_exists(spark, job_dir):
        held = spark.read.parquet(job_dir)
        if not _same_schema(held.schema, pairs.schema):
            raise ValueError("vault schema differs from pairs")
        cond = [pairs[c].eqNullSafe(held[c]) for c in pairs.columns]
        pairs = pairs.join(held, cond, "left_anti")
    pairs.write.mode("append").parquet(job_dir)
    from strata.sources.files import read_partitioned

    return read_partitioned(spark, vault_path, [job_column])


def reidentify(
    df: DataFrame,
    rules: Sequence[tuple[str, DataFrame, str, str]],
    how: str = "inner",
) -> DataFrame:
    """Swap tokens for clear values, column by column, keeping column order.

    Each rule is (column, vault, clear column, token column); the token is
    matched exactly. With ``how='inner'`` rows whose token is missing are
    dropped; ``how='left'`` keeps them with NULL. The vault is reduced to one
    clear value per token first, so a join never multiplies rows.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    out = df
    for i, (column, vault, clear, token) in enumerate(rules):
        lookup = first_values(vault, token, [clear]).select(
            F.col(token).alias(f"__tok{i}"), F.col(clear).alias(f"__clear{i}")
        )
        joined = out.join(lookup, out[column] == F.col(f"__tok{i}"), how)
        out = joined.select(
            *[F.col(f"__clear{i}").alias(c) if c == column else F.col(c) for c in out.columns]
        )
    return out


def rotate_salt(
    masked: DataFrame,
    vault: DataFrame,
    columns: Sequence[str],
    domain: Domain,
    salt: str,
    masked_path: str,
    vault_path: str,
) -> DataFrame:
    """Replace the tokens of ``columns`` by those of a new salt, without the clear source.

    ``vault`` holds the domain's pairs under the old salt. The masked table and the
    vault are written anew to folders that must not exist yet; the old ones stay as
    they are, to be switched once this succeeds. A token without a pair fails the
    write of the masked table, which comes first. Clear values are hashed before any
    shuffle, so they are written to the new vault alone. Returns the new masked table.
    """
    spark = masked.sparkSession
    clear, token = domain.field_alias, domain.mask_field_alias
    renewed = hash_mask(F.col(clear), domain.mask_type, hidden_text(spark, salt), domain.layout)
    out = masked
    for i, column in enumerate(columns):
        old, new = f"__old{i}", f"__new{i}"
        lookup = vault.select(F.col(token).alias(old), renewed.alias(new)).where(F.col(old).isNotNull()).dropDuplicates([old])
        found = F.coalesce(F.col(new), F.raise_error(F.lit(f"column {column}: a token has no pair in the vault")))
        joined = out.join(lookup, F.col(column) == F.col(old), "left")
        out = joined.select(*[with_pass_through(F.col(c), found).alias(c) if c == column else F.col(c) for c in masked.columns])
    out.write.parquet(masked_path)
    vault.select(clear, renewed.alias(token)).write.parquet(vault_path)
    return spark.read.parquet(masked_path)


def mask_and_record(
    df: DataFrame,
    fields: Sequence,
    domains: Mapping,
    salts: Mapping[str, str],
    vault_root: str,
    log_root: str | None,
    job: str,
    run_id: str,
    vault_fields: Sequence[str],
    at: dt.datetime | None = None,
    keep_only_log: bool = False,
    vault_tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Mask ``df`` by policy after recording the vault pairs of ``vault_fields``.

    The pairs are appended to each domain's log (by default ``<vault>_bkp``)
    under ``run_id`` and, unless
    ``keep_only_log``, merged into the domain's vault, before the masked rows
    are returned for writing. The output has the layout of ``mask_table``. For
    randomised ciphers the tokens are checkpointed once so the vault and the
    output hold the same tokens even if a task is retried. ``vault_tables``
    maps a domain to a catalog table name: that domain's vault is then the
    bucketed table of ``vault_merge_table``, stored under the vault root.
    """
    validate_policy(fields, domains, salts)
    spark = df.sparkSession
    active = [f for f in fields if f.active]
    by_name = {f.name: f for f in active}
    tokens = {
        f"__token_{n}": mask_expr(F.col(n), domains[by_name[n].domain], salts, by_name[n].pattern) for n in vault_fields
    }
    wide = df.withColumns(tokens)
    if any(domains[by_name[n].domain].mask_type in CIPHER_TYPES for n in vault_fields):
        wide = materialize(wide)
    when = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log_root = log_root or f"{vault_root.rstrip('/')}_bkp"
    for n in vault_fields:
        domain = domains[by_name[n].domain]
        pairs = vault_pairs(wide, n, f"__token_{n}", domain.field_alias, domain.mask_field_alias)
        vault_log(pairs, f"{log_root.rstrip('/')}/{domain.name}", job, run_id, when, keep_first_time=at is None)
        if keep_only_log:
            continue
        vault_path = f"{vault_root.rstrip('/')}/{domain.name}"
        if vault_tables and domain.name in vault_tables:
            vault_merge_table(spark, pairs, vault_tables[domain.name], vault_path)
        else:
            vault_merge(spark, pairs, vault_path)
    masked_names = {f.name for f in active}
    kept = [F.col(c) for c in df.columns if c not in masked_names]
    out = [
        (F.col(f"__token_{f.name}") if f.name in vault_fields else mask_expr(F.col(f.name), domains[f.domain], salts, f.pattern)).alias(f.output_name)
        for f in active
    ]
    return wide.select(*kept, *out)
