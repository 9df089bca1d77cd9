"""A file layout that lets readers skip files by either of two columns."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_two_way(df: DataFrame, path: str, ordered: str, other: str, files: int = 64) -> None:
    """Write ``df`` so that a value of ``ordered`` or of ``other`` lies in few files.

    ``ordered`` is a date or time. Its range is cut into equally full slices, about the square
    root of ``files``, and each slice is divided along ``other``: a filter on either
    column touches about one file in that root. Rows of one frequent value are
    divided further by ``ordered``, and repeated rows by their place in the input. NULLs come first.
    """
    moment = F.col(ordered).cast("timestamp").cast("bigint")
    slices = max(isqrt(files), 1)
    bounds = df.agg(F.percentile_approx(moment, [k / slices for k in range(1, slices)], 10000)).first()[0] if slices > 1 else None
    number = sum((F.coalesce((moment > bound).cast("int"), F.lit(0)) for bound in sorted(set(bounds or []))), F.lit(0))
    keys = {"slice of rows": number, "place of row": F.monotonically_increasing_id()}
    order = [F.col("`slice of rows`"), F.col(other), F.col(ordered), F.col("`place of row`")]
    df.withColumns(keys).repartitionByRange(files, *order).sortWithinPartitions(*order).drop(*keys).write.mode("overwrite").parquet(path)
