"""Intermediate tables in the shared folder, and bounded batches for Python workers."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from strata.session import work_path

#: Arrow batches stay near this size however long the texts are.
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Settings the corpus operators rely on.

    The session's ``spark.checkpoint.dir`` names the folder that all executors
    share; a local session without one gets a temporary folder.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written as Parquet to the shared folder and read back.

    Cuts the lineage with files that outlive any executor. The table has no
    known partitioning, so a later join may split its hot keys.
    """
    spark = df.sparkSession
    prepare(spark)
    path = work_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
