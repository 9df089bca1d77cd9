"""Money on account against the SQL statement, over the sample tables."""

from __future__ import annotations

from conftest import assert_same_rows

from strata.plans import cash_application
from strata.sqlfiles import sql_text


def test_applied_money_matches_its_statement(spark, sf_dir, duck):
    found = cash_application.apply_money_on_account_job(spark, sf_dir)
    assert found.count() > 0
    assert_same_rows(found, duck, sql_text(cash_application.__file__, "money_applied"))
