"""Several topics masked in one stream, and tables read over several connections. All values are made up."""

from __future__ import annotations

import hashlib

import pytest
from strata.streaming.topics import start_topic_masks


def sha(value):
    return hashlib.sha256(f"salt{value}".encode()).hexdigest()


def test_pairs_reach_the_vault_once_across_topics_and_restarts(spark, scratch_dir):
    a, b = f"{scratch_dir}/a", f"{scratch_dir}/b"
    topics = {"a": (a, spark.createDataFrame([], "doc string, n string").schema), "b": (b, spark.createDataFrame([], "x string, person string").schema)}
    target, vault = f"{scratch_dir}/masked", f"{scratch_dir}/vault"
    for wave in range(2):
        spark.createDataFrame([("p1", "1"), ("p1", "1"), ("NI", None), (f"p{2 + wave}", "2")], "doc string, n string").write.mode("append").parquet(a)
        spark.createDataFrame([("k", "p1"), (None, None), ("", "null")], "x string, person string").write.mode("append").parquet(b)
        start_topic_masks(spark, topics, ["doc", "person"], "salt", target, vault, f"{scratch_dir}/state").awaitTermination()
    masked = [(r.topic, tuple(r.record)) for r in spark.read.parquet(target).collect()]
    wave = [("a", (sha("p1"), "1"))] * 2 + [("a", ("NI", None)), ("b", ("k", sha("p1"))), ("b", (None, None)), ("b", ("", "null"))]
    assert sorted(masked, key=repr) == sorted(wave * 2 + [("a", (sha("p2"), "2")), ("a", (sha("p3"), "2"))], key=repr)
    pairs = [(r.clear, r.token) for r in spark.read.parquet(vault).collect()]
    assert sorted(pairs) == [(p, sha(p)) for p in ("p1", "p2", "p3")]
