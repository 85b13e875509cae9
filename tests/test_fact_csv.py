"""Scanning yearly fact CSV files from a landing folder (files written by the test)."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tests.conftest import data_dir
from tradeload.schema import EXPECTED_HEADER, EXPORT, FILE_COLUMNS, IMPORT, LOOKUPS
from tradeload.sources.fact_csv import line_number, read_headers, scan_fact_csv


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    return path


def test_scan_keeps_text_orders_lines_and_checks_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = EXPECTED_HEADER[EXPORT]
    # Made-up lines: quoted and unquoted fields, empty measures, the state NA.
    body = [f'"2023";"{m:02d}";"00001616";"11";"004";"NA";"01";"0000079";{i};;{i}.5' for i, m in enumerate([1, 2, 3, 1] * 60)]
    good = _write(folder, "EXP_2023.csv", [header] + body)
    html = _write(folder, "EXP_2020.csv", ["<!DOCTYPE html><html><body>503</body></html>"])
    heads = {r.src_file: r.header for r in read_headers(spark, [good, html]).collect()}
    assert heads["EXP_2023.csv"] == header and heads["EXP_2020.csv"].startswith("<!DOCTYPE")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = scan_fact_csv(spark, [good], EXPORT).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == len(body)
    ordered = sorted(rows, key=lambda r: r.line_no)
    assert [r.vl_fob for r in ordered] == [f"{i}.5" for i in range(len(body))]
    assert len({r.line_no for r in rows}) == len(rows)
    assert ordered[0].co_mes == "01" and ordered[0].sg_uf_ncm == "NA" and ordered[0].kg_liquido is None


@pytest.mark.parametrize("split", [300, 1 << 20])
def test_quoted_line_breaks_survive_file_splits(spark, split):
    folder, draw = tempfile.mkdtemp(prefix="run-", dir="/tmp"), random.Random(split)
    # Made-up codes, some with line breaks, quotes and separators; one spans several splits.
    odd = ["1\n", "\n", 'a"\r\nb;', '""', "é\n\n\n", ";", "plain", "\n".join(["x"] * 400), '"']
    rows = [["2023", "01", odd[draw.randrange(len(odd))] if i % 7 == 0 else "1616", "11", "004", "NA", "01", "79", str(i), "", "1"]
            for i in range(300)]
    lines = [";".join('"' + f.replace('"', '""') + '"' for f in row[:8]) + ";" + ";".join(row[8:]) for row in rows]
    path = _write(folder, "EXP_2023.csv", [EXPECTED_HEADER[EXPORT], *lines])
    with open(path, encoding="latin-1", newline="") as file:
        expected = [[f or None for f in row] for row in csv.reader(file, delimiter=";")][1:]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        found = scan_fact_csv(spark, [path], EXPORT)
        tasks = found.rdd.getNumPartitions()
        found = sorted(found.collect(), key=lambda r: r.line_no)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [list(r)[2:] for r in found] == expected == [[f or None for f in row] for row in rows]
    assert len({r.line_no for r in found}) == len(rows) and (tasks > 10 or split > 300)


def test_a_record_with_too_few_fields_fails(spark):
    path = _write(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "EXP_2023.csv", [EXPECTED_HEADER[EXPORT], '"2023";"01"'])
    with pytest.raises(Exception):
        scan_fact_csv(spark, [path], EXPORT).collect()


def test_refresh_from_landing_folder_files(spark):
    from tradeload.plans import refresh
    from tradeload.plans.warehouse import Warehouse, read_fact_table

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = EXPECTED_HEADER[EXPORT]
    # Made-up yearly files: three lines for 2022, two for 2023 (one with five decimals).
    f22 = _write(folder, "EXP_2022.csv", [header] + [f'"2022";"0{i}";"00001616";"11";"004";"SP";"01";"0000079";1;2;{i}' for i in (1, 2, 3)])
    f23 = _write(folder, "EXP_2023.csv", [header, '"2023";"01";"00001616";"11";"004";"SP";"01";"0000079";1;2;1.00005',
                                          '"2023";"02";"00001616";"11";"004";"NA";"01";"0000079";1;;7'])
    landed = read_headers(spark, [f22, f23]).withColumnRenamed("src_file", "file_name")
    lines = scan_fact_csv(spark, [f22, f23], EXPORT)
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    plan = {r.co_ano: (r.source_rows, r.reload) for r in refresh.refresh_exports(spark, lines, landed, wh).collect()}
    assert plan == {2022: (3, True), 2023: (2, True)}
    rows = sorted((r.co_ano, r.co_mes, str(r.vl_fob), r.kg_liquido) for r in read_fact_table(spark, wh.fact_path(EXPORT), EXPORT).collect())
    assert rows[3] == (2023, "01", "1.0001", rows[3][3]) and rows[4][3] is None and len(rows) == 5


def test_line_numbers_of_huge_files(spark):
    # The second task's first rows, in a split that starts beyond a tebibyte.
    rows = spark.createDataFrame([(2**40 + 5, 2**33), (2**40 + 5, 2**33 + 1)], "start long, id long")
    assert [r[0] for r in rows.select(line_number(F.col("start"), F.col("id"))).collect()] == [2**40 + 7, 2**40 + 8]


def test_refresh_everything_from_a_folder(spark):
    from tradeload.plans.landing import refresh_from_folder
    from tradeload.plans.warehouse import Warehouse, read_fact_table

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for flow, prefix in ((EXPORT, "EXP"), (IMPORT, "IMP")):
        for year in (2022, 2023):
            # One made-up line per file.
            values = [str(year), "01", "00001616", "11", "004", "NA", "01", "0000079"]
            values += ["1.5"] * (len(FILE_COLUMNS[flow]) - len(values))
            _write(folder, f"{prefix}_{year}.csv", [EXPECTED_HEADER[flow], ";".join(values)])
    bodies = dict(duckdb_rows(data_dir("sf0.001"), "SELECT file_name, body FROM landed_files WHERE body IS NOT NULL"))
    for name, _ in LOOKUPS.values():
        with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as out:
            out.write(bodies[name])
    warehouse = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse")
    done = {r.table_name: r.row_count for r in refresh_from_folder(spark, folder, warehouse).collect()}
    assert set(done) == set(LOOKUPS) and min(done.values()) > 0
    for flow in (EXPORT, IMPORT):
        assert sorted(r.co_ano for r in read_fact_table(spark, warehouse.fact_path(flow), flow).collect()) == [2022, 2023]
    names = [r.no_pais for r in spark.read.parquet(warehouse.path("pais")).collect()]
    assert any(not name.isascii() for name in names if name) and not any("\ufffd" in name for name in names if name)
