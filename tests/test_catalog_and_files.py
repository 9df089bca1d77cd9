"""Catalog operators, file layout and workbooks on small inputs built here."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from strata.operators.catalog import (
    evolve_table,
    layer_of,
    publish_table,
    register_table,
    table_columns,
    table_overwrite_partitions,
    table_replace,
)
from strata.operators.sinks import describe_parquet_files, file_manifest, write_batch, write_layout


def test_layer_rules():
    assert layer_of("fin_integration.t") == "integration"
    assert layer_of("fin_business.t") == "business"
    assert layer_of(None, "/lake/business/t") == "business"
    assert layer_of("fin_raw.t", "/lake/raw/t") == "raw"


def test_register_skips_unnamed_disabled_and_other_layers(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    path = f"{scratch_dir}/integration/t"
    df.write.parquet(path)
    assert not register_table(spark, None, path, df.schema)
    assert not register_table(spark, "fin_integration.t", path, df.schema, disabled=True)
    assert not register_table(spark, "fin_raw.t", f"{scratch_dir}/raw/t", df.schema)
    assert register_table(spark, "fin_integration.t", path, df.schema)
    assert spark.table("fin_integration.t").count() == 1


def test_evolve_adds_only_missing_data_columns(spark, scratch_dir):
    base = spark.createDataFrame([("k", "x")], "key string, Name string")
    path = f"{scratch_dir}/integration/evolve"
    spark.sql("DROP TABLE IF EXISTS evo_integration.items")
    publish_table(spark, base, path, "evo_integration.items")
    batch = spark.createDataFrame([("k", "x", 1.5, "b1")], "KEY string, name string, amount double, execution_ts string")
    added = evolve_table(spark, "evo_integration.items", batch, partition_by=["execution_ts"])
    assert added == ["amount"]
    assert [tuple(r) for r in table_columns(spark, "evo_integration.items").collect()] == [
        (1, "key", "string"), (2, "Name", "string"), (3, "amount", "double")
    ]
    assert spark.table("evo_integration.items").first().amount is None


def test_named_table_replace_and_partition_overwrite(spark, scratch_dir):
    name = "named_business.docs"
    first = spark.createDataFrame([("a", 1, "b1"), ("b", 2, "b2")], "k string, n int, batch string")
    table_replace(first, name, ["batch"], path=f"{scratch_dir}/docs")
    new = spark.createDataFrame([(9, "b2", "z")], "n int, batch string, k string")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    table_overwrite_partitions(new, name)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) == before
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("a", 1, "b1"), ("z", 9, "b2")]
    table_replace(spark.createDataFrame([("x",)], "only string"), name, path=f"{scratch_dir}/docs")
    assert spark.table(name).columns == ["only"] and spark.table(name).count() == 1


def test_layout_files_codec_and_manifest(spark, scratch_dir):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    path = f"{scratch_dir}/layout"
    write_layout(df, path, files=3, codec="zstd")
    files = describe_parquet_files(spark, path).collect()
    assert len(files) == 3 and sum(f.rows for f in files) == 1000 and {f.codec for f in files} == {"ZSTD"}
    listed = [r.file_path for r in file_manifest(spark, path, f"{scratch_dir}/layout.manifest").collect()]
    assert sorted(listed) == sorted(f.file_path for f in files)


def _workbook(rows, shared):
    """A minimal workbook whose first sheet uses shared strings (made up for the test)."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    body = []
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, v in enumerate(row):
            ref = f"{chr(65 + j)}{i}"
            if v is None:
                continue
            if isinstance(v, int):
                cells.append(f'<c r="{ref}" t="s"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v[1:]}</v></c>')
        body.append(f'<row r="{i}">{"".join(cells)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets><sheet name="A" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{strings}</sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def test_register_adds_only_the_written_batch(spark, scratch_dir):
    path = f"{scratch_dir}/integration/batches"
    rows = spark.createDataFrame([(1,)], "id int")
    write_batch(rows, path, "execution_ts", "20240101T000000")
    schema = rows.withColumn("execution_ts", F.lit("")).schema
    spark.sql("DROP TABLE IF EXISTS add_integration.batches")
    register_table(spark, "add_integration.batches", path, schema, ["execution_ts"])
    write_batch(rows, path, "execution_ts", "20240102T000000")
    register_table(spark, "add_integration.batches", path, schema, ["execution_ts"], new_partitions=[{"execution_ts": "20240102T000000"}])
    got = sorted(r.execution_ts for r in spark.table("add_integration.batches").collect())
    assert got == ["20240101T000000", "20240102T000000"]
