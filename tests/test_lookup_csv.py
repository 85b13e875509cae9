"""Lookup files read from a landing folder agree with the landed-body parser."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import duckdb_rows
from tests.conftest import data_dir
from tradeload.schema import LOOKUPS
from tradeload.sources import tables
from tradeload.sources.lookups import lookup, scan_lookup_csv


@pytest.mark.parametrize("name", ["pais", "ncm", "urf", "via", "blocos"])
def test_scan_lookup_csv_round_trip(spark, name):
    folder = data_dir("sf0.01")
    file_name, _ = LOOKUPS[name]
    body = duckdb_rows(folder, f"SELECT body FROM landed_files WHERE file_name = '{file_name}'")[0][0]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(landing, file_name)
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(body)
    from_file = sorted(tuple(r) for r in scan_lookup_csv(spark, path, name).collect())
    from_body = sorted(tuple(r) for r in lookup(tables.landed_files(spark, folder), name).collect())
    assert from_file == from_body
