"""Masking records as they arrive, feeding the re-identification vault.

Each micro-batch is masked by the domain policy. Before its output is written,
the batch's (clear, token) pairs are appended to the log under the batch id
and merged into each domain's vault. The output of a batch goes to its own
folder, replaced on replay, and the vault merge skips pairs already held, so a
replayed micro-batch adds neither rows nor pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.masking import Domain, MaskField, validate_policy
from strata.operators.partitions import partition_dir
from strata.operators.vault import mask_and_record

BATCH_LABEL = "stream_batch"


def start_mask_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    fields: Sequence[MaskField],
    domains: Mapping[str, Domain],
    salts: Mapping[str, str],
    vault_root: str,
    log_root: str,
    job: str,
    vault_fields: Sequence[str] = (),
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    keep_only_log: bool = False,
    vault_tables: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start masking files arriving in ``source``; one output folder per micro-batch."""
    validate_policy(fields, domains, salts)

    def process(batch: DataFrame, batch_id: int) -> None:
        masked = mask_and_record(
            batch, fields, domains, salts, vault_root, log_root, job, str(batch_id), vault_fields,
            keep_only_log=keep_only_log, vault_tables=vault_tables,
        )
        masked.write.mode("overwrite").parquet(partition_dir(target, BATCH_LABEL, str(batch_id)))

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


def read_masked_output(spark: SparkSession, target: str) -> DataFrame:
    """The masked rows of every committed micro-batch."""
    return spark.read.parquet(target).drop(BATCH_LABEL)
