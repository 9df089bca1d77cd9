"""Session helpers: the shared work folder."""

import pytest
from pyspark.errors import AnalysisException

from strata.session import checkpoint_root, remove_work, work_path


def test_work_paths_are_fresh_and_under_the_shared_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_removed_work_is_gone_and_other_work_stays(spark):
    a, b = work_path(spark, "x"), work_path(spark, "x")
    for path in (a, b):
        spark.range(3).write.parquet(path)
    remove_work(spark, a)
    assert spark.read.parquet(b).count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(a)
