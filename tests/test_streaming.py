"""Streams over small files written here: each file once across runs, idempotent upserts."""

from pyspark.sql import functions as F
from strata.streaming.ingest import ingest_once
from strata.streaming.upsert import start_upsert_stream

SCHEMA = "id int, v string"


def test_each_file_is_loaded_once_across_runs(spark, scratch_dir):
    source, target, checkpoint = (f"{scratch_dir}/{n}" for n in ("src", "dst", "ck"))
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA).coalesce(1).write.mode("append").parquet(source)
    ingest_once(spark, source, target, checkpoint, schema)
    ingest_once(spark, source, target, checkpoint, schema)
    assert spark.read.parquet(target).count() == 2
    spark.createDataFrame([(2, None)], SCHEMA).coalesce(1).write.mode("append").parquet(source)
    ingest_once(spark, source, target, checkpoint, schema)
    got = sorted((tuple(r) for r in spark.read.parquet(target).collect()), key=repr)
    assert got == sorted([(1, "a"), (1, "a"), (2, None)], key=repr)


def test_stream_upsert_is_idempotent_and_ordered(spark, scratch_dir):
    source, table, checkpoint = (f"{scratch_dir}/{n}" for n in ("src", "tbl", "ck"))
    schema = "branch string, doc int, updated int, total int, execution_ts string"
    first = [("01", 1, 1, 10, "b1"), ("01", 1, 2, 11, "b1"), ("02", 2, 1, 20, "b1")]
    second = [("01", 1, 1, 12, "b2"), ("03", 3, 1, 30, "b2")]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(source)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(source)
    struct = spark.createDataFrame([], schema).schema
    for _ in range(2):
        query = start_upsert_stream(spark, source, struct, table, checkpoint, ["branch", "doc"], ["updated"], "execution_ts", ["branch"])
        query.awaitTermination()
    stored_schema = spark.createDataFrame([], schema).withColumn("commit_ts", F.lit("")).schema
    got = sorted(tuple(r) for r in spark.read.schema(stored_schema).parquet(table).select("branch", "doc", "total", "commit_ts").collect())
    assert got == [("01", 1, 12, "b2"), ("02", 2, 20, "b1"), ("03", 3, 30, "b2")]
