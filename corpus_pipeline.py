"""From raw documents to shards for training.

Documents without a language go, one document of each group of near duplicates
stays, documents with benchmark passages go, the sources are mixed to their
target weights, and the result is laid out in shards of near-equal bytes. Every
stage works on the Parquet files that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, language, mixing, shards, simhash
from strata.llm.storage import prepare, stored
from strata.sources.files import read_table

SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
SHARDS = 16


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognisable language, learnt from the labelled ones."""
    prepare(spark)
    return language.drop_undecided(docs, language.train(docs.select("doc_id", "text", "lang")))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare(spark)
    return simhash.keep_one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark table."""
    prepare(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_mix(docs, SOURCE_WEIGHTS, MIX_SHARE)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and place in it."""
    return shards.shard_documents(docs, SHARDS)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
