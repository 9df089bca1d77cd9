"""Access to the SQL files kept beside the jobs they state results for."""

from __future__ import annotations

from pathlib import Path


def sql_text(module_file: str, name: str) -> str:
    """The text of ``<name>.sql`` in the folder of ``module_file``."""
    return (Path(module_file).parent / f"{name}.sql").read_text(encoding="utf-8")
