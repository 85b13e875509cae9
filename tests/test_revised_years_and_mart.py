"""Refresh by content fingerprints, the wide mart table, code repairs, spans of months and opportunities."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, normalize
from tests.conftest import data_dir, scales
from tests.test_lookup_reports import connection
from tradeload.operators.complexity import export_opportunities, product_complexity_index, product_proximity
from tradeload.operators.facts import current_facts
from tradeload.operators.repairs import repair_orphan_codes
from tradeload.plans import fingerprints, mart, periods, reports
from tradeload.plans.refresh import LoadRefused
from tradeload.plans.sql import facts_cte
from tradeload.plans.warehouse import Warehouse, append_facts, data_files, delete_year, read_fact_table, year_files
from tradeload.schema import CODE_COLUMNS, EXPECTED_HEADER, EXPORT, IMPORT, raw_line_schema, stored_schema
from tradeload.sources import tables


# Lines made up for the tests.
def line(year, no, fob, month="03"):
    return (f"EXP_{year}.csv", no, year, month, "00001616", "11", "004", "SP", "01", "0000079", None, "1", fob)


def exports(spark, *rows):
    return {EXPORT: spark.createDataFrame(list(rows), raw_line_schema(EXPORT))}


def held(spark, warehouse):
    rows = read_fact_table(spark, warehouse.fact_path(EXPORT), EXPORT).collect()
    return sorted((r.co_ano, r.co_mes, str(r.vl_fob)) for r in rows)


def test_a_year_revised_at_equal_size_is_reloaded_and_fingerprints_spare_the_stored_rows(spark, scratch, monkeypatch):
    warehouse = Warehouse(scratch)
    landed = spark.createDataFrame(
        [(f"EXP_{y}.csv", EXPECTED_HEADER[EXPORT]) for y in (2022, 2023)], "file_name string, header string"
    )

    def run(*rows):
        report = fingerprints.refresh_revised_years(spark, exports(spark, *rows), landed, warehouse).collect()
        return {r.co_ano: (r.source_rows, r.stored_rows, r.revised, r.reload) for r in report}

    first = [line("2022", 1, "1.0"), line("2022", 2, None), line("2022", 3, "3"), line("2023", 1, "9")]
    assert run(*first) == {2022: (3, 0, True, True), 2023: (1, 0, True, True)}
    before = held(spark, warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(fingerprints, "read_fact_table", None)  # reading stored rows would fail
        shuffled = [line("2022", 5, "3.00"), line("2022", 7, None), line("2022", 8, "1"), first[3]]
        assert run(*shuffled) == {2022: (3, 3, False, False), 2023: (1, 1, False, True)}
        assert held(spark, warehouse) == before
        # As many lines and the same total, but other values.
        revised = [line("2022", 1, "2"), line("2022", 2, None), line("2022", 3, "2"), first[3]]
        assert run(*revised) == {2022: (3, 3, True, True), 2023: (1, 1, False, True)}
    assert held(spark, warehouse) == [(2022, "03", "2.0000")] * 2 + [(2022, "03", "None"), (2023, "03", "9.0000")]
    # Other jobs change the files, which makes the fingerprint worthless.
    delete_year(spark, warehouse.fact_path(EXPORT), 2022, EXPORT)
    files = year_files(spark, warehouse.fact_path(EXPORT), EXPORT, [2022, 2023])
    with pytest.raises(LoadRefused, match="vl_fob"):
        run(*revised, line("2023", 2, "oops"))
    assert year_files(spark, warehouse.fact_path(EXPORT), EXPORT, [2022, 2023]) == files
    assert run(*revised)[2022] == (3, 0, True, True)


def stage(spark, folder, scratch):
    warehouse = Warehouse(scratch)
    for flow in (EXPORT, IMPORT):
        append_facts(tables.stored_facts(spark, folder, flow).select(*stored_schema(flow).names), warehouse.fact_path(flow))
    return warehouse


MART = """
WITH f AS (SELECT * FROM stored_exports UNION ALL BY NAME SELECT * FROM stored_imports),
p AS (SELECT co_ncm, min(no_ncm_por) AS no_ncm_por, min(co_sh6) AS co_sh6, min(co_isic_classe) AS co_isic_classe
      FROM ncm WHERE co_ncm IS NOT NULL GROUP BY 1),
h AS (SELECT co_sh6, min(co_sh4) AS co_sh4, min(no_sh4_por) AS no_sh4_por, min(co_sh2) AS co_sh2, min(no_sh2_por) AS no_sh2_por
      FROM ncm_sh GROUP BY 1),
i AS (SELECT co_isic_classe, min(co_isic_secao) AS co_isic_secao, min(no_isic_secao) AS no_isic_secao FROM ncm_isic GROUP BY 1),
b AS (SELECT co_pais, list_sort(list_distinct(list(co_bloco))) AS blocs FROM blocos WHERE co_bloco IS NOT NULL GROUP BY 1),
c AS (SELECT co_pais, min(no_pais) AS no_pais, coalesce(any_value(blocs), []) AS blocs FROM pais LEFT JOIN b USING (co_pais)
      WHERE co_pais IS NOT NULL GROUP BY 1),
u AS (SELECT co_unid, min(sg_unid) AS sg_unid FROM unidade GROUP BY 1), v AS (SELECT co_via, min(no_via) AS no_via FROM via GROUP BY 1),
o AS (SELECT co_urf, min(no_urf) AS no_urf FROM urf GROUP BY 1),
s AS (SELECT sg_uf, min(no_uf) AS no_uf, min(no_regiao) AS no_regiao FROM uf GROUP BY 1)
SELECT {columns} FROM f LEFT JOIN p USING (co_ncm) LEFT JOIN h USING (co_sh6) LEFT JOIN i USING (co_isic_classe)
LEFT JOIN c USING (co_pais) LEFT JOIN u ON f.co_unid = u.co_unid LEFT JOIN v USING (co_via) LEFT JOIN o USING (co_urf)
LEFT JOIN s ON sg_uf = sg_uf_ncm"""


@pytest.mark.parametrize("scale", scales())
def test_mart_matches_sql_and_a_failed_write_keeps_it(spark, scratch, scale):
    folder = data_dir(scale)
    warehouse = stage(spark, folder, scratch)
    columns = ", ".join("f.co_unid" if c == "co_unid" else c for c in mart.MART_COLUMNS)
    expected = normalize(connection(folder).execute(MART.format(columns=columns)).fetchall())
    landed = tables.landed_files(spark, folder)
    found = mart.publish_trade_mart(spark, landed, warehouse)
    assert normalize(found.collect()) == expected
    files = data_files(spark, warehouse.path(mart.MART_TABLE), found.schema)
    broken = landed.withColumn("body", F.raise_error(F.lit("the landing folder can't be read")).cast("string"))
    with pytest.raises(Exception):
        mart.publish_trade_mart(spark, broken, warehouse)
    assert data_files(spark, warehouse.path(mart.MART_TABLE), found.schema) == files


def edits_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True))
    a, b = sorted((a, b), key=len)
    return 1 if len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b))) else 2


@pytest.mark.parametrize("scale", scales())
def test_code_repairs_match_a_comparison_with_every_lookup_code(spark, scale):
    links = {"co_pais": "pais", "co_urf": "urf", "co_via": "via", "co_ncm": "ncm", "co_unid": "unidade", "sg_uf_ncm": "uf"}
    con, expected = connection(data_dir(scale)), set()
    for column, table in links.items():
        key = "sg_uf" if table == "uf" else column
        known = {r[0] for r in con.execute(f"SELECT DISTINCT {key} FROM {table} WHERE {key} IS NOT NULL").fetchall()}
        counts = {"source": Counter(), "legacy": Counter()}
        for code, n in con.execute(f"""SELECT {column}, count(*) FROM (SELECT {column} FROM export_lines UNION ALL
                                       SELECT {column} FROM import_lines) WHERE {column} IS NOT NULL GROUP BY 1""").fetchall():
            counts["source"][code] += n
            plain = code.isascii() and code.isdigit() and column != "sg_uf_ncm"
            counts["legacy"][str(int(code)) if plain else code] += n
        padded = defaultdict(set)
        for code in known:
            padded[code.strip(" \t\n\r ").lstrip("0")].add(code)
        for form, codes in counts.items():
            for code, n in codes.items():
                if code not in known:
                    rule, found = "padding", padded.get(code.strip(" \t\n\r ").lstrip("0"))
                    if not found:
                        rule, found = "typo", {k for k in known if abs(len(k) - len(code)) < 2 and edits_apart(k, code) == 1}
                    expected.add((form, column, code, n, rule if found else None, len(found), min(found) if len(found) == 1 else None))
    rows = reports.repair_orphan_codes(spark, data_dir(scale)).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_ambiguous_padded_and_mistyped_codes(spark):
    # Made-up lookup and lines.
    body = "CO_PAIS;NO_PAIS\n003;a\n03;b\n12;c\n13;d\n"
    landed = spark.createDataFrame([("PAIS.csv", body)], "file_name string, body string")
    codes = [" 3", "1", "12 ", "12", "99"]
    lines = spark.createDataFrame([(c,) for c in codes], "co_pais string")
    for other in set(CODE_COLUMNS) - {"co_pais"}:
        lines = lines.selectExpr("*", f"cast(null as string) {other}")
    found = {r.code: tuple(r)[4:] for r in repair_orphan_codes(lines, landed).collect() if r.form == "source"}
    assert found == {" 3": ("padding", 2, None), "1": ("typo", 2, None), "12 ": ("padding", 1, "12"), "99": (None, 0, None)}


def test_spans_of_months_are_answered_within_their_errors(spark, scratch):
    folder = data_dir("sf0.01")
    facts = current_facts(*(tables.fact_lines(spark, folder, flow) for flow in (EXPORT, IMPORT)))
    found = periods.period_trade_statistics(periods.save_month_statistics(spark, facts, Warehouse(scratch))).collect()
    months = defaultdict(list)
    for flow, year, month, *values in duckdb_rows(folder, "WITH " + facts_cte() + """
            SELECT movimentacao, co_ano, co_mes, vl_fob, kg_liquido, co_ncm FROM facts WHERE co_mes IS NOT NULL AND co_ano IS NOT NULL"""):
        months[flow, f"{year}-{month}"].append(values)
    spans = {(f, a, b) for f, a in months for g, b in months if f == g and a <= b}
    assert {tuple(r)[:3] for r in found} == spans and len(found) == len(spans)
    for r in found:
        rows = [v for (f, m), vs in months.items() if f == r.movimentacao and r.first_month <= m <= r.last_month for v in vs]
        values = sorted(float(fob) / float(kg) for fob, kg, _ in rows if fob is not None and kg is not None and kg > 0)
        products = len({ncm for _, _, ncm in rows if ncm is not None})
        assert (r.lines, r.fob, r.unit_values) == (len(rows), sum((v[0] or Decimal(0)) for v in rows), len(values))
        assert abs(r.products - products) <= 0.03 * products
        for value, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, rel_tol=1e-12)]
            target, slack = math.ceil(q * len(values)), max(1, 0.01 * len(values))
            assert ranks and ranks[0] - slack <= target <= ranks[-1] + slack


def test_opportunities_match_their_definition(spark):
    folder = data_dir("sf0.01")
    facts = current_facts(*(tables.fact_lines(spark, folder, flow) for flow in (EXPORT, IMPORT)))
    near = defaultdict(dict)
    for r in product_proximity(facts).collect():
        near[r.co_sh4_a][r.co_sh4_b] = near[r.co_sh4_b][r.co_sh4_a] = r.proximity
    rca = {(r.sg_uf_ncm, r.co_sh4): r for r in reports.revealed_comparative_advantage(spark, folder).collect()}
    own = defaultdict(set)
    for (state, heading), r in rca.items():
        if r.rca >= 1:
            own[state].add(heading)
    pci = {r.co_sh4: r.pci for r in product_complexity_index(spark, facts).collect()}
    headings = set().union(*own.values())
    expected = {
        (state, p): sum(v for q, v in near[p].items() if q in own[state]) / sum(near[p].values())
        for state in own for p in headings - own[state] if near[p]
    }
    found = {(r.sg_uf_ncm, r.co_sh4): r for r in export_opportunities(spark, facts).collect()}
    assert found.keys() == expected.keys()
    for key, r in found.items():
        assert math.isclose(r.density, expected[key], rel_tol=1e-9, abs_tol=1e-12)
        assert r.fob == (rca[key].fob if key in rca else 0) and math.isclose(r.pci, pci[key[1]], rel_tol=1e-6, abs_tol=1e-9)
