"""Physical plans: built-in expressions, pruning, no cartesian products, no fan-out."""

from pyspark.sql import functions as F

from strata.operators.batches import filter_partitions
from strata.plans import billing, privacy


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hash_and_aes_plans_stay_in_the_jvm(spark, sf_dir):
    for job in (privacy.mask_document_sha256_job, privacy.mask_policy_job, privacy.encrypt_gcm_job, privacy.encrypt_cfb_job):
        plan = _plan(job(spark, sf_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_snapshot_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(billing.credit_line_snapshot_job(spark, sf_dir))
    assert "ReadSchema: struct<COD_FILIAL:string,DocEntry:bigint,BaseEntry:bigint,BaseType:int,execution_ts:string>" in plan


def test_partition_filters_reach_the_scan(spark, sf_dir, scratch_dir):
    titles = spark.read.parquet(f"{sf_dir}/tuition_titles.parquet")
    path = f"{scratch_dir}/titles"
    titles.write.partitionBy("NUM_ANO_COMPETENCIA", "IND_NATUREZA_REMATRICULA").parquet(path)
    stored = spark.read.schema(titles.schema).parquet(path)
    df = filter_partitions(stored, ["NUM_ANO_COMPETENCIA=2024/IND_NATUREZA_REMATRICULA=S"], ["NUM_ANO_COMPETENCIA"])
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "NUM_ANO_COMPETENCIA" in plan.split("PartitionFilters: [")[1].split("]")[0]
    files = {r.f.split("/")[-3] + "/" + r.f.split("/")[-2] for r in df.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    assert files == {"NUM_ANO_COMPETENCIA=2024/IND_NATUREZA_REMATRICULA=S"}


def test_latest_batch_uses_a_subquery_not_a_collect(spark, sf_dir):
    df = billing.invoice_snapshot_job(spark, sf_dir)
    assert "Subquery" in _plan(df) or "subquery" in _plan(df).lower()
    assert df.where(F.col("execution_ts") != "20240305T020000").count() == 0


def test_current_integration_reads_no_older_batch(spark, sf_dir, scratch_dir):
    landing = spark.read.parquet(f"{sf_dir}/credit_line_landing.parquet")
    path = f"{scratch_dir}/credit_line"
    for last in ("20240302T020000", "20240304T020000"):
        billing.publish_snapshot(spark, landing.where(F.col("execution_ts") <= last), path, "credit_line")
    current = billing.current_integration(spark, path, "credit_line")
    assert current.count() == landing.where("execution_ts = '20240304T020000'").count()
    assert {f.split("/")[-2] for f in current.inputFiles()} == {"execution_ts=20240304T020000"}
    assert "ubquery" not in _plan(current)
