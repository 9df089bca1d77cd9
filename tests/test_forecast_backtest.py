"""The forecast tested on the past: known payments, and no knowledge of later ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import cashflow


def test_backtest_equals_single_forecasts_and_ignores_later_payments(spark, sf_dir, duck):
    titles = spark.read.parquet(f"{sf_dir}/tuition_titles.parquet")
    days = [dt.date(2024, 3, 1), dt.date(2024, 11, 1)]
    found = {(r.as_of, r.forecast_month): r for r in cashflow.forecast_backtest(titles, days).collect()}
    assert len(found) == 12
    came = dict(duck.execute("SELECT date_trunc('month', DAT_PAGAMENTO)::DATE, sum(VLR_TITULO) FROM tuition_titles WHERE DAT_PAGAMENTO IS NOT NULL GROUP BY 1").fetchall())
    for (_, month), row in found.items():
        assert row.actual_inflow == came.get(month, 0)
        assert row.relative_error == (pytest.approx(row.expected_inflow / float(row.actual_inflow) - 1) if row.actual_inflow else None)
    alone = cashflow.cash_inflow_forecast(titles, days[0]).groupBy("forecast_month").agg(F.sum("expected_inflow").alias("x"))
    assert {r.forecast_month: pytest.approx(r.x) for r in alone.collect()} == {m: found[d, m].expected_inflow for d, m in found if d == days[0]}
    moved = titles.withColumn("DAT_PAGAMENTO", F.when(F.col("DAT_PAGAMENTO") >= F.lit(days[0]), F.lit(dt.datetime(2025, 12, 1))).otherwise(F.col("DAT_PAGAMENTO")))
    again = cashflow.forecast_backtest(moved, days[:1]).collect()
    assert [pytest.approx(r.expected_inflow) for r in again] == [found[r.as_of, r.forecast_month].expected_inflow for r in again]
