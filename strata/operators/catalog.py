"""Catalog publication: named tables, external registration and schema evolution.

Outputs of the integration and business layers are registered as external
tables over their folders, so they can be queried by name. Registration is
idempotent; partitions written by path are recovered with ``MSCK REPAIR``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Layers whose outputs are published in the catalog.
CATALOGUED_LAYERS = ("integration", "business")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def layer_of(name: str | None, path: str | None = None) -> str | None:
    """The layer from the database suffix (``x_integration``), else from the path."""
    if name and "." in name:
        database = name.split(".")[-2]
        for layer in (*CATALOGUED_LAYERS, "raw", "landing"):
            if database.lower().endswith(f"_{layer}") or database.lower() == layer:
                return layer
    if path:
        for layer in (*CATALOGUED_LAYERS, "raw", "landing"):
            if f"/{layer}/" in f"{path.rstrip('/')}/".lower():
                return layer
    return None


def in_other_catalog(name: str) -> bool:
    """Whether a table name has three parts and names a catalog beside the session's own."""
    parts = name.split(".")
    return len(parts) > 2 and parts[0].lower() != "spark_catalog"


def is_catalogued(name: str | None, path: str | None = None) -> bool:
    """Whether an output has a ``database.table`` name and lies in a layer that is published."""
    return bool(name) and "." in name and layer_of(name, path) in CATALOGUED_LAYERS


def register_table(
    spark: SparkSession,
    name: str | None,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    disabled: bool = False,
    new_partitions: Sequence[Mapping[str, object]] | None = None,
) -> bool:
    """Create the external table ``name`` over ``path`` and recover its partitions.

    Skipped (returns False) when disabled, when no ``database.table`` name is
    given, or when the layer is not one of ``CATALOGUED_LAYERS``. Partition
    columns are declared with the types in ``schema``, so text batch ids stay
    text. A job that knows the partitions it wrote passes them as
    ``new_partitions`` and only those are added to an existing table; otherwise
    every partition folder is listed (``MSCK REPAIR``). An existing table gains the
    columns it lacks. Refreshes cached file
    listings after every call.
    """
    if disabled or not is_catalogued(name, path):
        return False
    database = name.rsplit(".", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    if spark.catalog.tableExists(name) and table_location(spark, name) != path.rstrip("/"):
        # The output moved: register the table again over its new folder.
        spark.sql(f"DROP TABLE {_quote(name)}")
    created = not spark.catalog.tableExists(name)
    if created:
        data = [f for f in schema.fields if f.name not in partition_by]
        parts = [schema[p] for p in partition_by]
        columns = _ddl(T.StructType(data + parts))
        partition_clause = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE {_quote(name)} ({columns}) USING {fmt} {partition_clause} LOCATION '{path}'"
        )
    else:
        evolve_table(spark, name, schema, partition_by)
    if partition_by and new_partitions is not None and not created:
        for spec in new_partitions:
            values = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items())
            spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS PARTITION ({values})")
    elif partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")
    spark.catalog.refreshTable(name)
    return True


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    name: str | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Replace the output at ``path`` with ``df``, register it, and read it back."""
    from strata.operators.sinks import write_replace

    write_replace(df, path, partition_by, fmt)
    register_table(spark, name, path, df.schema, partition_by, fmt)
    return spark.read.format(fmt).schema(df.schema).load(path).select(*df.columns)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a table is stored in, without the file-system scheme."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").collect()
    if not rows:
        return None
    location = rows[0].data_type
    for scheme in ("file://", "file:"):
        if location.startswith(scheme):
            location = location[len(scheme):]
    return location.rstrip("/")


def evolve_table(spark: SparkSession, name: str, df: DataFrame | T.StructType, partition_by: Sequence[str] = ()) -> list[str]:
    """Add to ``name`` the data columns of ``df`` (or of a schema) it lacks; never drop or retype.

    Names match without case. A new partition column only logs a warning, since
    a table's partitioning cannot change in place. Returns the added names.
    """
    table = spark.table(name)
    existing = {c.lower() for c in table.columns}
    table_partitions = {
        c.name.lower() for c in spark.catalog.listColumns(name) if c.isPartition
    }
    added: list[str] = []
    new_fields: list[T.StructField] = []
    for f in (df if isinstance(df, T.StructType) else df.schema).fields:
        if f.name.lower() in existing:
            continue
        if f.name in partition_by or f.name.lower() in table_partitions:
            log.warning("table %s: new partition column %s is not added", name, f.name)
            continue
        new_fields.append(f)
        added.append(f.name)
    if new_fields:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({_ddl(T.StructType(new_fields))})")
        spark.catalog.refreshTable(name)
    return added


def switch_table(rows: DataFrame, name: str, path: str) -> None:
    """Let an unpartitioned table hold exactly ``rows``, in one step for its readers.

    The rows are written to the one of two folders, ``path`` and ``path.other``, that
    the table does not use, and then its location is changed. ``rows`` may read the
    table itself. If writing fails the table keeps its former rows; repeating the run
    completes it. Running queries can finish, as the former folder stays until the next switch.
    """
    from strata.operators.sinks import write_replace

    spark, path = rows.sparkSession, path.rstrip("/")
    exists = spark.catalog.tableExists(name)
    folder = f"{path}.other" if exists and table_location(spark, name) == path.removeprefix("file://").removeprefix("file:") else path
    write_replace(rows, folder)
    if exists:
        evolve_table(spark, name, rows.schema)
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name.rsplit('.', 1)[0])}")
        spark.sql(f"CREATE TABLE {_quote(name)} ({_ddl(rows.schema)}) USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """``ordinal, column_name, data_type`` for each column of a table, in order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(spark.table(name).schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def table_replace(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    path: str | None = None,
) -> None:
    """Create or replace a named table's rows, schema and partitioning together.

    With ``path`` the table is external, stored at that folder. A three-part name
    (``catalog.schema.table``) writes through that catalog, which decides where the
    table is stored and whether readers see the change in one step.
    """
    if in_other_catalog(name):
        if path:
            raise ValueError(f"{name}: its catalog decides where the table is stored")
        df.sparkSession.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(name.rsplit('.', 1)[0])}")
        writer = df.writeTo(_quote(name))
        if partition_by:
            writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
        writer.createOrReplace()
        return
    database = name.rsplit(".", 1)[0] if "." in name else None
    if database:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    writer = df.write.format(fmt).mode("overwrite").partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def table_overwrite_partitions(df: DataFrame, name: str) -> None:
    """Overwrite only the partitions of ``name`` present in ``df``.

    Columns are matched by name (``insertInto`` matches by position). The
    session's overwrite mode is set to dynamic for the write and then restored.
    """
    spark = df.sparkSession
    target_columns = spark.table(name).columns
    aligned = df.select(*target_columns)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        aligned.write.insertInto(name, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    spark.catalog.refreshTable(name)


def sql_model(spark: SparkSession, name: str, sql: str, materialized: str = "view", path: str | None = None) -> DataFrame:
    """A named SELECT kept as a temporary view or saved as a table, at ``path`` if given."""
    df = spark.sql(sql)
    if materialized == "view":
        df.createOrReplaceTempView(name)
    elif materialized == "table":
        table_replace(df, name, path=path)
    else:
        raise ValueError(f"unknown materialization {materialized!r}")
    return spark.table(name)
