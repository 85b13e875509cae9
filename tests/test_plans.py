"""Physical plans: partition pruning on the year, pushed filters, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from tests.conftest import data_dir
from tradeload.operators.facts import filter_year
from tradeload.plans import reports
from tradeload.plans.warehouse import append_facts, read_fact_table
from tradeload.schema import EXPORT
from tradeload.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_year_filter_prunes_partitions(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/exports"
    stored = tables.stored_facts(spark, data_dir("sf0.001"), EXPORT)
    append_facts(stored, folder)
    text = plan_text(filter_year(read_fact_table(spark, folder, EXPORT), 2022))
    assert "PartitionFilters: [isnotnull(co_ano" in text and "= 2022" in text


def test_current_facts_push_the_file_filter_and_prune_columns(spark):
    text = plan_text(reports.top_partner_countries(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(src_file" in text
    assert "ReadSchema: struct<src_file:string,co_ano:string,co_pais:string,vl_fob:string>" in text


@pytest.mark.parametrize("name", [
    "conformed_trade_facts", "top_products_by_country", "trade_by_bloc", "profile_fact_columns",
    "late_lines_report", "source_vs_stored_diff", "orphan_codes_report", "extract_update_stamps",
])
def test_no_python_udf_in_plans(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text
