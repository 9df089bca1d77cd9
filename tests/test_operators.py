"""Operator edge cases on small rows built here, checked against brute force."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F
from strata.operators.batches import filter_current_period, latest_snapshot, partition_predicate
from strata.operators.columns import normalized_name, rename_cast, sanitized_names
from strata.operators.dedup import dedup_by_key, union_distinct
from strata.operators.ordering import asc, desc, pick_first


def test_sanitized_names():
    assert sanitized_names(["a b", "a;b", "()", "_id", "x__y"]) == ["a_b", "a_b_1", "column_2", "id", "x_y"]
    assert sanitized_names(["A", "a", "a_1", "tab\there", "x={y}"]) == ["A", "a_1", "a_1_1", "tab_here", "x_y"]


def test_normalized_names():
    assert normalized_name("Descrição (R/S)") == "descricao_rs"
    assert normalized_name("Dt. Emissão") == "dt_emissao"
    assert normalized_name("ÇÃO Ú") == "cao_u"


def test_rename_cast_lenient(spark):
    df = spark.createDataFrame([(" 7 ", "a"), ("1.5", "b"), ("x", "c"), (None, "d"), ("-2.9", "e")], "n string, s string")
    out = rename_cast(df, [("n", "num", "int"), ("num", "num2", "bigint")])
    assert out.columns == ["num2", "s"]
    assert [r.num2 for r in out.collect()] == [7, 1, None, None, -2]
    assert rename_cast(df, []).collect() == df.collect()


def _repair_by_scan(text):
    """Scan left to right; rewrite bare True/False outside quotes."""
    if text is None:
        return None
    out, i, quote = [], 0, None
    while i < len(text):
        ch = text[i]
        if quote:
            out.append(ch)
            if ch == "\\" and i + 1 < len(text):
                out.append(text[i + 1])
                i += 2
                continue
            if ch == quote:
                quote = None
            i += 1
            continue
        if ch in "\"'":
            quote = ch
            out.append(ch)
            i += 1
            continue
        m = re.match(r"(True|False)\b", text[i:])
        prev = text[i - 1] if i else ""
        if m and not (prev.isalnum() or prev == "_"):
            out.append(m.group(1).lower())
            i += len(m.group(1))
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def _brute_pick(rows, key_idx, order):
    """First row per key by ``order`` (list of (index, descending)), NULLs last, then all columns."""
    def sort_key(row):
        parts = []
        for idx, descending in order:
            v = row[idx]
            if v is None:
                parts.append((1, 0))
            elif descending:
                parts.append((0, -v if isinstance(v, int) else tuple(-ord(c) for c in v) + (1,)))
            else:
                parts.append((0, v))
        parts.extend((1, "") if v is None else (0, v) for v in row)
        return parts
    best = {}
    for row in rows:
        k = row[key_idx]
        if k not in best or sort_key(row) < sort_key(best[k]):
            best[k] = row
    return sorted(best.values(), key=repr)


def test_pick_first_matches_brute_force(spark):
    rnd = random.Random(7)
    words = ["a", "ab", "b", "", "é", "Z", None]
    # One hot key holds about a third of the rows.
    rows = [
        (rnd.choice(["hot"] * 5 + ["k1", "k2", "k3", None, "k4"]), rnd.choice(words), rnd.choice([None, 1, 5, -3, 7]), rnd.choice(words))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "k string, s string, n int, t string")
    got = sorted((tuple(r) for r in pick_first(df, ["k"], [desc("s"), asc("n"), desc("n")]).collect()), key=repr)
    assert got == _brute_pick(rows, 0, [(1, True), (2, False), (2, True)])


def test_dedup_by_key_groups_null_keys(spark):
    df = spark.createDataFrame([(None, "b"), (None, "a"), ("x", "c")], "k string, v string")
    got = sorted((tuple(r) for r in dedup_by_key(df, ["k"], [asc("v")]).collect()), key=repr)
    assert got == sorted([(None, "a"), ("x", "c")], key=repr)


def test_union_distinct_null_equals_null(spark):
    a = spark.createDataFrame([("p", None), ("p", "r")], "person string, reason string")
    b = spark.createDataFrame([("p", None), ("q", "r ")], "person string, reason string")
    assert sorted(map(tuple, union_distinct(a, b).collect()), key=repr) == sorted([("p", None), ("p", "r"), ("q", "r ")], key=repr)


def test_latest_snapshot_drops_documents_missing_from_latest(spark):
    df = spark.createDataFrame([("d1", "20240101"), ("d2", "20240101"), ("d1", "20240102")], "doc string, execution_ts string")
    assert [r.doc for r in latest_snapshot(df, "execution_ts").collect()] == ["d1"]
    empty = df.where(F.lit(False))
    assert latest_snapshot(empty, "execution_ts").count() == 0


def test_partition_predicate_and_period(spark):
    df = spark.createDataFrame([(2024, "S"), (2024, "s"), (2025, "N"), (None, "S"), (2023, "S")], "y int, f string")
    pred = partition_predicate(["y=2024/f=S", "y=02025"], integer_keys=["y"])
    assert sorted(tuple(r) for r in df.where(pred).collect()) == [(2024, "S"), (2025, "N")]
    kept = filter_current_period(df, {"f": "S"}, "y", dt.date(2024, 6, 30))
    assert [tuple(r) for r in kept.collect()] == [(2024, "S")]
    with pytest.raises(ValueError):
        partition_predicate(["y"])
