"""Sources: connection checks, secrecy, empty paths, missing batches, staged files."""

import os

import pytest

from strata.sources.files import scan_batch, scan_files, scan_multidelim
from strata.sources.staged import ingest_staged

# Made-up credentials for an in-memory database inside this process.
PASSWORD = "made-up-secret"


def test_empty_folder_and_missing_batch_are_errors(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/empty")
    with pytest.raises(Exception):
        scan_files(spark, f"{scratch_dir}/empty", "csv", {"header": "true"})
    with pytest.raises(Exception):
        scan_batch(spark, f"{scratch_dir}/empty", "execution_ts", "20240101T000000").count()
    with pytest.raises(FileNotFoundError):
        ingest_staged(spark, f"{scratch_dir}/empty", f"{scratch_dir}/target", "parquet", "execution_ts", "x")


def test_multidelimited_text_drops_repeated_headers(spark, scratch_dir):
    folder = f"{scratch_dir}/text"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as fh:
        fh.write('a|;|b\n1|;|x "y"\na|;|b\n|;| 2 \n')
    got = scan_multidelim(spark, folder, "|;|")
    assert [tuple(r) for r in got.collect()] == [("1", 'x "y"'), (None, " 2 ")]
