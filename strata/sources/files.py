"""File sources: whole folders, single batches and multi-character delimiters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.columns import batch_from_path
from strata.operators.partitions import HIVE_NULL, partition_dir


def load_or_missing(reader, path: str) -> DataFrame:
    """``reader.load(path)``; a missing path or one with no data files is FileNotFoundError."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no data files under {path}") from error
        raise


# Listing options that also apply when checking a path for data files.
_LISTING_OPTIONS = ("recursiveFileLookup", "pathGlobFilter", "modifiedBefore", "modifiedAfter")
# Formats whose schema is fixed, so an empty path does not fail schema inference.
_FIXED_SCHEMA_FORMATS = ("text", "binaryFile")


def has_data_files(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> bool:
    """Whether ``path`` holds at least one data file (a one-row listing job, no data read)."""
    listing_options = {k: v for k, v in dict(options or {}).items() if k in _LISTING_OPTIONS}
    try:
        listing = spark.read.format("binaryFile").options(**listing_options).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return listing.select("path").limit(1).count() > 0


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_files(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read a path in any Spark format with pass-through reader options.

    A path with no data files is an error, not an empty table. With
    ``header``, CSV columns are named by the header in file order; without a
    schema every CSV column is text.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = load_or_missing(reader, path)
    # Formats that infer a schema already fail on an empty path.
    if (schema is not None or fmt in _FIXED_SCHEMA_FORMATS) and not has_data_files(spark, path, options):
        raise FileNotFoundError(f"no data files under {path}")
    return df


def scan_batch(
    spark: SparkSession,
    path: str,
    label: str,
    batch: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read only ``<path>/<label>=<batch>``, adding the label as text.

    Reading the batch folder itself means no other batch is listed or read, and
    the label is the given id as text rather than a value inferred from the
    folder name (an all-digit id would otherwise come back as a number). A
    missing batch folder is an error.
    """
    df = scan_files(spark, partition_dir(path, label, batch), fmt, options)
    if label in df.columns:
        df = df.drop(label)
    return df.select("*", F.lit(batch).alias(label))


def scan_latest_batch(spark: SparkSession, path: str, label: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """The newest batch with rows of a folder laid out as ``<label>=<batch>``; empty if there is none.

    Batches are found by their folders' names, so the files of older ones are never listed or read.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    entries = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [entry.getPath().getName() for entry in entries]
    batches = [n for n in names if n.startswith(f"{label}=") and not n.endswith(HIVE_NULL)]
    for name in sorted(batches, key=unquote, reverse=True):
        batch = spark.read.format(fmt).schema(schema).option("basePath", path).load(f"{path.rstrip('/')}/{name}")
        if not batch.isEmpty():
            return batch
    return spark.createDataFrame([], schema)


def read_partitioned(spark: SparkSession, path: str, text_labels: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder with the given partition columns kept as text."""
    inferred = spark.read.format(fmt).load(path).schema
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name in text_labels else f for f in inferred.fields
    ]
    return spark.read.format(fmt).schema(T.StructType(fields)).load(path)


def scan_multidelim(
    spark: SparkSession,
    path: str,
    sep: str,
    header: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Text with a multi-character delimiter; every column is text.

    Lines equal to the header are dropped wherever they occur (files that were
    concatenated repeat it). An empty field reads as NULL.
    """
    opts = {"sep": sep, "header": str(header).lower(), "quote": "\u0000", "escape": "\u0000"}
    opts.update(dict(options or {}))
    df = scan_files(spark, path, "csv", opts)
    if header:
        is_header = None
        for c in df.columns:
            term = F.col(c).eqNullSafe(F.lit(c))
            is_header = term if is_header is None else is_header & term
        df = df.where(~is_header)
    return df


def scan_with_batch_from_path(spark: SparkSession, path: str, label: str, fmt: str = "parquet") -> DataFrame:
    """Every file under ``path``; the label comes from each file's ``label=value`` folder.

    Files directly under ``path`` get ''. A label column stored in the files is
    kept as stored.
    """
    df = spark.read.format(fmt).option("recursiveFileLookup", "true").load(path)
    return batch_from_path(df, label)
