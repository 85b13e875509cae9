"""Database publication without a database, and lookup refreshes that stop half-way."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tradeload.plans import publish, refresh
from tradeload.plans.warehouse import Warehouse
from tradeload.schema import LOOKUPS
from tradeload.sources import tables


class Connection:
    """Stands in for a JDBC connection and notes what happens to it; made up for the tests."""

    def __init__(self, fails_at=None):
        self.fails_at, self.seen = fails_at, []

    def setAutoCommit(self, value):
        self.seen.append(("auto", value))

    def createStatement(self):
        return self

    def executeUpdate(self, sql):
        if sql == self.fails_at:
            raise RuntimeError(sql)
        self.seen.append(sql)

    def commit(self):
        self.seen.append("commit")

    def rollback(self):
        self.seen.append("rollback")


def test_replacing_rows_is_one_transaction():
    years = publish.replacement_statements("facts", "facts_loading", ["co_ano", "vl_fob"], [2022, 2023])
    assert years == [
        "DELETE FROM facts WHERE co_ano IN (2022, 2023)",
        "INSERT INTO facts (co_ano, vl_fob) SELECT co_ano, vl_fob FROM facts_loading",
    ]
    assert publish.replacement_statements("via", "via_loading", ["co_via"], None)[0] == "DELETE FROM via"
    good, bad = Connection(), Connection(fails_at=years[1])
    publish.run_together(good, years)
    assert good.seen == [("auto", False), *years, "commit"]
    with pytest.raises(RuntimeError):
        publish.run_together(bad, years)
    assert bad.seen == [("auto", False), years[0], "rollback"]


def test_a_lookup_refresh_stopped_between_tables_is_made_good_by_the_next(spark, scratch, monkeypatch):
    landed, warehouse, installed = tables.landed_files(spark, data_dir("sf0.001")), Warehouse(scratch), []
    replace = refresh.replace_table

    def stop_after_three(df, path):
        if refresh.LOOKUP_STAGING not in path:
            if len(installed) == 3:
                raise RuntimeError("stopped")
            installed.append(path)
        replace(df, path)

    monkeypatch.setattr(refresh, "replace_table", stop_after_three)
    with pytest.raises(RuntimeError):
        refresh.refresh_lookups(spark, landed, warehouse)
    monkeypatch.setattr(refresh, "replace_table", replace)
    counts = {r.table_name: r.row_count for r in refresh.refresh_lookups(spark, landed, warehouse).collect()}
    assert {name: spark.read.parquet(warehouse.path(name)).count() for name in LOOKUPS} == counts
