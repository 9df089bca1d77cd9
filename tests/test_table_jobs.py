"""Jobs over the stored tables compared with their SQL statements."""

import pytest

from strata.plans import billing


def test_snapshot_columns_follow_contract(spark, sf_dir):
    df = billing.invoice_snapshot_job(spark, sf_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        (out, t.replace(" ", "")) for _, out, t in billing.INVOICE_CONTRACT
    ]
