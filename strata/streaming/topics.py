"""Masking the records of several topics in one stream, with one vault.

All topics are hashed with the same salt, so a person has the same token in each.
The stream remembers in its state, by token alone, which pairs it has passed on:
the vault receives each once, also after a restart, and is never read.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.masking import PASS_THROUGH, hash_mask
from strata.operators.partitions import partition_dir
from strata.streaming.masking import BATCH_LABEL


def mask_topic(records: DataFrame, topic: str, masked: Collection[str], salt: str) -> DataFrame:
    """Records as (topic, record, pairs): the values in column order as text, and the (clear, token) pairs among them."""
    tokens = {c: hash_mask(F.col(c).cast("string"), "sha256", salt) for c in records.columns if c in masked}
    values = [tokens.get(c, F.col(c).cast("string")) for c in records.columns]
    pairs = [F.struct(F.col(c).cast("string").alias("clear"), token.alias("token")) for c, token in tokens.items()]
    known = F.filter(F.array(*pairs), lambda p: ~p["clear"].isin(*PASS_THROUGH)) if pairs else F.array().cast("array<struct<clear:string,token:string>>")
    return records.select(F.lit(topic).alias("topic"), F.array(*values).alias("record"), known.alias("pairs"))


def start_topic_masks(
    spark: SparkSession, topics: Mapping[str, tuple[str, T.StructType]], masked: Collection[str], salt: str,
    target: str, vault: str, checkpoint: str, fmt: str = "parquet", files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start masking the files that arrive for each topic (name to folder and schema).

    Every micro-batch replaces its own folder of ``target`` (topic, record) and of
    ``vault`` (clear, token), so that a replayed one repeats nothing.
    """
    options = {"maxFilesPerTrigger": str(files_per_trigger)} if files_per_trigger else {}

    def arriving() -> DataFrame:
        streams = [
            mask_topic(spark.readStream.format(fmt).schema(schema).options(**options).load(folder), topic, masked, salt)
            for topic, (folder, schema) in topics.items()
        ]
        return reduce(DataFrame.unionByName, streams)

    pairs = arriving().select(F.explode("pairs").alias("p")).select("p.*").dropDuplicates(["token"])
    records = arriving().select("topic", "record")
    rows = records.unionByName(pairs, allowMissingColumns=True)

    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        found = batch.where("token is not null").select("clear", "token")
        found.write.mode("overwrite").parquet(partition_dir(vault, BATCH_LABEL, str(number)))
        batch.where("token is null").select("topic", "record").write.mode("overwrite").parquet(partition_dir(target, BATCH_LABEL, str(number)))
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
