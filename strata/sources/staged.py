"""Staged files: turning files dropped in a stage folder into one landing batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.sinks import write_batch
from strata.sources.files import load_or_missing, scan_batch


def _any_case_suffix(suffix: str) -> str:
    return "*" + "".join(f"[{ch.lower()}{ch.upper()}]" if ch.isalpha() else ch for ch in suffix)


def read_staged(spark: SparkSession, stage: str, fmt: str) -> DataFrame:
    """Every file under ``stage`` (nested folders too) whose name ends in ``fmt``, in any case.

    Other files are ignored. An empty stage is an error (schema inference
    finds no file).
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true").option("pathGlobFilter", _any_case_suffix(fmt))
    return load_or_missing(reader, stage)


def ingest_staged(
    spark: SparkSession,
    stage: str,
    target: str,
    fmt: str,
    label: str,
    batch: str,
) -> DataFrame:
    """Load staged files as batch ``batch`` of ``target``; returns the batch read back.

    Files are read in place and rewritten under new unique names, so equal
    names in different stage folders never collide. A rerun replaces the batch.
    """
    rows = read_staged(spark, stage, fmt)
    write_batch(rows, target, label, batch)
    return scan_batch(spark, target, label, batch)
