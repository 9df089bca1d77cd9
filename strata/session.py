"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate data (checkpoints, staged rewrites, JSON texts for schema inference) lives
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting
names shared storage; this module never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for "
            "intermediate tables before running jobs that stage data"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared work folder."""
    return f"{checkpoint_root(spark)}/strata-work/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used before a job overwrites a path its own plan reads, and where random
    values (IVs, nonces) must not be recomputed when a task is retried.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def hidden_text(spark: SparkSession, text: str) -> Column:
    """A secret for use in expressions: plans and event logs show a subquery in its place."""
    return spark.createDataFrame([(text,)], "secret string").scalar()


def remove_work(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with ``work_path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def ship_with_tasks(*modules) -> None:
    """Send the given modules' functions to Python workers by value.

    Functions that run inside tasks (pandas UDFs, ``mapInPandas``) are
    otherwise pickled by reference and need this package installed on every
    executor; by value, each task carries the code it runs.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
