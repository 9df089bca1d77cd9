"""Contract batches typed, repaired and quarantined, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans.contract_load import load_contracts

COLUMNS = "COD_CONTRATO string, DAT_NASCIMENTO string, VLR_MENSALIDADE string, DAT_ATUALIZACAO string, execution_ts string"


@pytest.mark.parametrize(
    ("date", "fee", "time", "expected", "problems"),
    [
        ("29/02/2000", "1000.35", "2024-01-31 23:59:59", (dt.date(2000, 2, 29), Decimal("1000.35"), dt.datetime(2024, 1, 31, 23, 59, 59)), []),
        ("2001-12-31", "1.000,78", None, (dt.date(2001, 12, 31), Decimal("1000.78"), None), []),
        ("", "196,2", "", (None, Decimal("196.20"), None), []),
        ("29/02/2001", "1.000", "2024-01-31", (None, None, None), ["birth date", "fee", "update time"]),
        ("1/2/2001", "123456789012345678", " 2024-01-31 00:00:00", (None, None, None), ["birth date", "fee", "update time"]),
        ("2001-12-31\n", "12,345", "2024-01-31 24:00:00", (None, None, None), ["birth date", "fee", "update time"]),
        ("31-12-2001", "1.00.000,00", "2024-02-30 10:00:00", (None, None, None), ["birth date", "fee", "update time"]),
        ("0000-01-01", "-5", "2024-01-31 10:60:00", (None, None, None), ["birth date", "fee", "update time"]),
        (None, "0" * 40 + "7", None, (None, Decimal("7.00"), None), []),
    ],
)
def test_layouts(spark, scratch_dir, date, fee, time, expected, problems):
    rows = spark.createDataFrame([("c1", date, fee, time, "b1")], COLUMNS)
    row = load_contracts(rows, "b1", f"{scratch_dir}/good", f"{scratch_dir}/quarantine").first()
    assert (row.DAT_NASCIMENTO, row.VLR_MENSALIDADE, row.DAT_ATUALIZACAO, row.problems) == (*expected, problems)


def test_repeats_conflicts_and_reruns(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/good", f"{scratch_dir}/quarantine"
    rows = [("c1", None, "1", None, "b2"), ("c1", None, "1", None, "b2"), ("c2", None, "1", None, "b2"), ("c2", None, "1,0", None, "b2"), ("c3", "x", "1", None, "b2"), ("c4", None, "1", None, "b1")]
    landing = spark.createDataFrame(rows, COLUMNS)
    for batch in ("b1", "b2", "b2"):
        loaded = load_contracts(landing, batch, table, quarantine).collect()
    assert sorted((r.COD_CONTRATO, r.problems) for r in loaded) == [("c1", []), ("c2", ["conflict"]), ("c2", ["conflict"]), ("c3", ["birth date"])]
    assert sorted(r.COD_CONTRATO for r in spark.read.parquet(table).collect()) == ["c1", "c4"]
    # The quarantine keeps the texts as they came.
    assert sorted((r.COD_CONTRATO, r.DAT_NASCIMENTO, r.VLR_MENSALIDADE) for r in spark.read.parquet(quarantine).collect()) == [("c2", None, "1"), ("c2", None, "1,0"), ("c3", "x", "1")]
    # A repaired batch leaves the quarantine.
    load_contracts(landing.where("COD_CONTRATO = 'c1'"), "b2", table, quarantine)
    assert spark.read.parquet(quarantine).isEmpty()
