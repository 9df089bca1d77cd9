"""Upserting landing batches into a keyed table as their files arrive.

All batches of a micro-batch are upserted at once with ``merge.upsert_latest``: a
key takes its row from the last batch that has it, as if they had been upserted
in label order. So the table is rewritten once however many batches have piled up.
An upsert of the same rows is idempotent, so a micro-batch replayed after a failure
changes nothing, and the stream's checkpoint makes a restart resume at the next file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators.merge import upsert_latest


def upsert_batches(
    spark: SparkSession,
    changes: DataFrame,
    table_path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    label: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Upsert the batches of ``changes``, the last one winning; each row records its batch's id as commit."""
    rows = changes.where(F.col(label).isNotNull())
    if not rows.isEmpty():
        upsert_latest(spark, table_path, rows, keys, ["commit_ts", *order_by], partition_by, "commit_ts", F.col(label))


def start_upsert_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    label: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_batches(spark, batch, table_path, keys, order_by, label, partition_by)

    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.load(source)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
