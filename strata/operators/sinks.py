"""Sinks: replace, partition overwrite, batch partitions, file layout, manifests.

Write options are set per writer, never on the session, so one job's choice
cannot leak into the next. Partitioned writes first rebalance rows by the
partition columns, so each partition is written by few tasks (AQE sizes them
and splits a skewed partition) instead of one file per task and partition.
No sink funnels a table through one task unless a file count asks for it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.columns import stamp_batch
from strata.operators.partitions import decode_path_value, escape_partition_value, partition_dir, partition_path

log = logging.getLogger(__name__)


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


def _writer(df: DataFrame, fmt: str, options: Mapping[str, str] | None):
    return df.write.format(fmt).options(**dict(options or {}))


def write_replace(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """The output becomes exactly ``df``: every earlier file and partition goes."""
    (
        _writer(_balanced(df, partition_by), fmt, options)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .save(path)
    )


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace the partitions present in ``df``; keep every other partition."""
    if not partition_by:
        raise ValueError("write_partitions needs partition columns")
    (
        _writer(_balanced(df, partition_by), fmt, options)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def write_batch(
    df: DataFrame,
    path: str,
    label: str,
    batch: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` as batch ``batch`` with the label as the last partition key.

    A rerun replaces its own batch and leaves other batches alone. With no other
    partition key the batch folder is replaced as a whole, so a rerun with no
    rows leaves the batch empty. With other keys, the (key, batch) partitions
    present in ``df`` are replaced and the batch's other partitions, left from
    an earlier run, are emptied.
    """
    stamped = stamp_batch(df, label, batch)
    if partition_by:
        spark = df.sparkSession
        stored = _batch_partitions(spark, path, partition_by, label, batch, stamped.schema, fmt)
        written: set[tuple] = set()
        if stored:
            # Only a rerun pays for listing the new rows' partitions.
            # An empty text is stored as NULL.
            written = {tuple(None if v == "" else v for v in r) for r in stamped.select(*partition_by).distinct().collect()}
        write_partitions(stamped, path, [*partition_by, label], fmt, options)
        data_schema = stamped.drop(*partition_by, label).schema
        for values in stored - written:
            spark.createDataFrame([], data_schema).write.format(fmt).mode("overwrite").save(
                partition_path(path, [*partition_by, label], [*values, batch])
            )
        return
    (
        _writer(stamped.drop(label), fmt, options)
        .mode("overwrite")
        .save(partition_dir(path, label, batch))
    )


def _batch_partitions(spark: SparkSession, path: str, keys: Sequence[str], label: str, batch: str, schema, fmt: str) -> set[tuple]:
    """Partition values of ``keys`` stored for one batch; reads partition values only."""
    pattern = "/".join([path.rstrip("/"), *["*"] * len(keys), f"{label}={escape_partition_value(batch)}"])
    try:
        stored = spark.read.format(fmt).schema(schema).option("basePath", path).load(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    # One row per partition of the batch: bounded by the partition count.
    return {tuple(r) for r in stored.select(*keys).distinct().collect()}


def write_batch_inline(
    df: DataFrame,
    path: str,
    label: str,
    batch: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write straight into ``<path>/<label>=<batch>``, keeping the label in the files.

    The id is escaped in the folder name the way Spark escapes partition values,
    so partition discovery reads back the same id.
    """
    stamped = stamp_batch(df, label, batch)
    _writer(stamped, fmt, options).mode("overwrite").save(partition_dir(path, label, batch))


def write_layout(
    df: DataFrame,
    path: str,
    files: int | None = None,
    codec: str = "snappy",
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Write with a chosen number of data files and compression codec.

    ``files`` redistributes rows round-robin into that many tasks, each writing
    one file; without it Spark's own rebalancing picks sizes.
    """
    out = df.repartition(files) if files else df.hint("rebalance")
    out.write.format(fmt).mode(mode).option("compression", codec).save(path)


def live_files(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame:
    """One row per data file holding rows of the table, ``file_path`` once each, as Spark reads it."""
    return (
        spark.read.format(fmt)
        .load(table_path)
        .select(decode_path_value(F.col("_metadata.file_path")).alias("file_path"))
        .distinct()
    )


def file_manifest(spark: SparkSession, table_path: str, manifest_path: str, fmt: str = "parquet") -> DataFrame:
    """Publish the table's live data files as text at ``manifest_path``."""
    files = live_files(spark, table_path, fmt)
    files.write.mode("overwrite").text(manifest_path)
    return spark.read.text(manifest_path).select(F.col("value").alias("file_path"))


def describe_parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, rows, codec`` of each Parquet data file under ``path``, from its footer.

    Only file paths are listed through Spark (file contents are not read into
    rows); each task opens its files and reads just the footers.
    """

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in batches:
            out = []
            for file_path in pdf["path"]:
                fs, inner = pafs.FileSystem.from_uri(file_path)
                with fs.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                codec = meta.row_group(0).column(0).compression if meta.num_row_groups else None
                out.append((file_path, meta.num_rows, codec))
            yield pd.DataFrame(out, columns=["file_path", "rows", "codec"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.select("path").mapInPandas(footers, "file_path string, rows long, codec string")
