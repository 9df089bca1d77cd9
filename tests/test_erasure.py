"""Persons forgotten in every place that names them, on persons made up for the test."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from strata.functions.masking import hash_mask
from strata.operators.catalog import switch_table
from strata.operators.sinks import write_partitions
from strata.operators.vault import vault_pairs
from strata.plans import erasure
from strata.sources.files import read_partitioned

MASKED = ["COD_CPFCGC_PES", "NOM_ALUNO"]
ROWS = [("c1", "111", "Ana", "b1"), ("c1", "111", "Ana", "b2"), ("c2", "222", "Ana", "b1"), ("c2", "222", "Rui", "b1"), ("c3", None, "Eva", "b1"), ("c4", "444", None, "b2")]
LEFT = [("c1", "111", "Ana", "b1"), ("c1", "111", "Ana", "b2"), ("c2", None, None, "b1"), ("c2", None, None, "b1"), ("c3", None, "Eva", "b1"), ("c4", "444", None, "b2")]


def _rows(df):
    return sorted((tuple(r[c] for c in ("COD_CONTRATO", *MASKED, "execution_ts")) for r in df.collect()), key=repr)


def test_persons_vanish_and_a_failed_run_can_be_repeated(spark, scratch_dir, monkeypatch):
    landing, masked, vault = f"{scratch_dir}/landing", f"{scratch_dir}/masked", f"erasure_{uuid.uuid4().hex[:8]}.vault"
    contracts = spark.createDataFrame(ROWS, "COD_CONTRATO string, COD_CPFCGC_PES string, NOM_ALUNO string, execution_ts string")
    tokens = {c: hash_mask(F.col(c), "sha256", "salt") for c in MASKED}
    write_partitions(contracts, landing, ["execution_ts"])
    write_partitions(contracts.withColumns(tokens), masked, ["execution_ts"])
    pairs = vault_pairs(contracts, MASKED[0], tokens[MASKED[0]]).union(vault_pairs(contracts, MASKED[1], tokens[MASKED[1]])).distinct()
    switch_table(pairs, vault, f"{scratch_dir}/vault")
    copy = erasure.MaskedCopy(masked, MASKED, vault, f"{scratch_dir}/vault", "salt")

    def run():
        gone = erasure.persons_missing_from(read_partitioned(spark, landing, ["execution_ts"]), "b2")
        erasure.forget_persons(spark, landing, gone, copy)

    with monkeypatch.context() as broken:
        broken.setattr(erasure, "_drop_unused_pairs", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError, match="disk full"):
            run()
    for _ in range(2):
        run()
        assert _rows(read_partitioned(spark, landing, ["execution_ts"])) == sorted(LEFT, key=repr)
        known = {r.TOKEN: r.CLEAR_VALUE for r in spark.table(vault).collect()}
        assert set(known.values()) == {"111", "444", "Ana", "Eva"}
        names = [(c, known.get(p), known.get(n), b) for c, p, n, b in _rows(read_partitioned(spark, masked, ["execution_ts"]))]
        assert sorted(names, key=repr) == sorted(LEFT, key=repr)
    # Neither folder of the vault, the current or the former one, still holds a pair.
    for folder in (f"{scratch_dir}/vault", f"{scratch_dir}/vault.other"):
        assert {r.CLEAR_VALUE for r in spark.read.parquet(folder).collect()} == {"111", "444", "Ana", "Eva"}
