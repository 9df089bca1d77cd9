"""Load each arriving file exactly once, across runs and restarts.

A file-source stream remembers in its checkpoint which files it has taken, and
the file sink commits each micro-batch to its own log, so a job that is stopped
and started again loads only files not yet committed. ``availableNow`` runs
take everything present and then stop, which suits a scheduled job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def start_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    clean_source: str | None = None,
    archive_dir: str | None = None,
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start the ingest stream; the caller waits for or stops it.

    ``clean_source`` (``archive`` or ``delete``) lets Spark move or remove
    source files once a later batch has committed them.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**dict(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    writer = reader.load(source).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(target)


def ingest_once(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **kwargs,
) -> None:
    """Load every file not loaded before into ``target`` and stop."""
    query = start_ingest(spark, source, target, checkpoint, schema, fmt, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
