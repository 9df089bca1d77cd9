"""Partition folder names: escaping batch ids the way Spark writes them.

Spark escapes some characters of a partition value in the folder name
(``label=value``) with %XX. Writing straight into a batch folder must use the
same escaping so that partition discovery reads the id back unchanged, and file
paths in ``_metadata.file_path`` are URIs, which escape the '%' once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Spark escapes in partition folder names, besides control characters.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def escape_partition_value(value: str) -> str:
    """The folder-name spelling of a partition value."""
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in value)


def partition_dir(root: str, label: str, value: str) -> str:
    return f"{root.rstrip('/')}/{label}={escape_partition_value(value)}"


def _percent_decode(c: Column) -> Column:
    # url_decode also reads '+' as a space; protect literal '+' first.
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def decode_path_value(c: Column, twice: bool = False) -> Column:
    """Decode a partition value taken from a folder name (or from a file URI)."""
    once = _percent_decode(c)
    return _percent_decode(once) if twice else once


# Folder name Spark uses for a NULL partition value.
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def partition_path(root: str, columns: Sequence[str], values: Sequence[object]) -> str:
    """The folder of one partition (several levels), NULL values included."""

    def spelled(v: object) -> str:
        if v is None or v == "":
            return HIVE_NULL
        return escape_partition_value(str(v).lower() if isinstance(v, bool) else str(v))

    parts = [f"{k}={spelled(v)}" for k, v in zip(columns, values)]
    return "/".join([root.rstrip("/"), *parts])
