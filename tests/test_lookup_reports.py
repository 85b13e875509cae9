"""Reports that join lookups, against DuckDB with lookups parsed by Python's csv module."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter

import duckdb
import pytest

from tests.compare import TABLES, diff
from tests.conftest import data_dir, scales
from tradeload.plans import reports
from tradeload.plans.sql import facts_cte
from tradeload.schema import EXPECTED_HEADER, EXPORT, IMPORT, LOOKUPS


def connection(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    bodies = dict(con.execute("SELECT file_name, body FROM landed_files WHERE body IS NOT NULL").fetchall())
    for name, (file_name, cols) in LOOKUPS.items():
        rows = list(csv.reader(io.StringIO(bodies[file_name], newline=""), delimiter=";"))
        header, data = rows[0], [r for r in rows[1:] if r]
        idx = [header.index(c) for c in cols]
        con.execute(f"CREATE TABLE {name} ({', '.join(c.lower() + ' VARCHAR' for c in cols)})")
        values = [[(r[i] if i < len(r) and r[i] != "" else None) for i in idx] for r in data]
        con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' for _ in cols)})", values)
    return con


NAMES = {
    "pais_n": "SELECT co_pais, min(no_pais) AS no_pais FROM pais WHERE co_pais IS NOT NULL GROUP BY 1",
    "ncm_n": "SELECT co_ncm, min(no_ncm_por) AS no_ncm_por FROM ncm WHERE co_ncm IS NOT NULL GROUP BY 1",
    "uf_n": "SELECT sg_uf, min(no_uf) AS no_uf FROM uf WHERE sg_uf IS NOT NULL GROUP BY 1",
    "sh2_n": "SELECT co_sh2, min(no_sh2_por) AS no_sh2_por FROM ncm_sh WHERE co_sh2 IS NOT NULL GROUP BY 1",
    "via_n": "SELECT co_via, min(no_via) AS no_via FROM via WHERE co_via IS NOT NULL GROUP BY 1",
    "urf_n": "SELECT co_urf, min(no_urf) AS no_urf FROM urf WHERE co_urf IS NOT NULL GROUP BY 1",
    "links": """SELECT DISTINCT b.co_pais, b.co_bloco, n.no_bloco FROM blocos b
                JOIN (SELECT co_bloco, min(no_bloco) AS no_bloco FROM blocos GROUP BY 1) n USING (co_bloco)
                WHERE b.co_pais IS NOT NULL AND b.co_bloco IS NOT NULL""",
}

SQL = {
    "top_partner_countries": """
        SELECT movimentacao, co_ano, CAST(rank AS INTEGER), co_pais, no_pais, fob FROM (
          SELECT movimentacao, co_ano, co_pais, sum(vl_fob) AS fob,
                 row_number() OVER (PARTITION BY movimentacao, co_ano ORDER BY sum(vl_fob) DESC NULLS LAST, co_pais) AS rank
          FROM facts WHERE co_pais IS NOT NULL GROUP BY 1, 2, 3) LEFT JOIN pais_n USING (co_pais) WHERE rank <= 10""",
    "top_products_by_country": """
        SELECT movimentacao, co_ano, co_pais, CAST(rank AS INTEGER), co_ncm, no_ncm_por, fob, kg FROM (
          SELECT movimentacao, co_ano, co_pais, co_ncm, sum(vl_fob) AS fob, sum(kg_liquido) AS kg,
                 row_number() OVER (PARTITION BY movimentacao, co_ano, co_pais ORDER BY sum(vl_fob) DESC NULLS LAST, co_ncm) AS rank
          FROM facts WHERE co_pais IS NOT NULL AND co_ncm IS NOT NULL GROUP BY 1, 2, 3, 4) LEFT JOIN ncm_n USING (co_ncm) WHERE rank <= 5""",
    "exports_by_state": """
        SELECT co_ano, sg_uf_ncm, no_uf, lines, kg, fob,
               CASE WHEN sum(fob) OVER (PARTITION BY co_ano) <> 0 THEN CAST(fob AS DOUBLE) / CAST(sum(fob) OVER (PARTITION BY co_ano) AS DOUBLE) END
        FROM (SELECT co_ano, sg_uf_ncm, count(*) AS lines, sum(kg_liquido) AS kg, sum(vl_fob) AS fob FROM facts
              WHERE movimentacao = 'EXPORTACAO' GROUP BY 1, 2) LEFT JOIN uf_n ON sg_uf = sg_uf_ncm""",
    "exports_by_chapter": """
        SELECT movimentacao, co_ano, co_sh2, no_sh2_por, lines, kg, fob FROM (
          SELECT movimentacao, co_ano, substr(co_ncm, 1, 2) AS co_sh2, count(*) AS lines, sum(kg_liquido) AS kg, sum(vl_fob) AS fob
          FROM facts GROUP BY 1, 2, 3) LEFT JOIN sh2_n USING (co_sh2)""",
    "trade_by_bloc": """
        SELECT movimentacao, co_ano, co_bloco, min(no_bloco), count(DISTINCT co_pais), count(*), sum(vl_fob)
        FROM facts JOIN links USING (co_pais) GROUP BY 1, 2, 3""",
    "exports_by_state_and_bloc": """
        SELECT co_ano, sg_uf_ncm, co_bloco, any_value(no_uf), min(no_bloco), count(*), sum(vl_fob)
        FROM facts JOIN links USING (co_pais) LEFT JOIN uf_n ON sg_uf = sg_uf_ncm
        WHERE movimentacao = 'EXPORTACAO' GROUP BY 1, 2, 3""",
    "trade_by_transport_mode": """
        SELECT movimentacao, co_ano, co_via, any_value(no_via), count(*), sum(kg_liquido), sum(vl_fob)
        FROM facts LEFT JOIN via_n USING (co_via) GROUP BY 1, 2, 3""",
    "top_customs_offices": """
        SELECT movimentacao, co_ano, CAST(rank AS INTEGER), co_urf, no_urf, lines, fob FROM (
          SELECT movimentacao, co_ano, co_urf, count(*) AS lines, sum(vl_fob) AS fob,
                 row_number() OVER (PARTITION BY movimentacao, co_ano ORDER BY sum(vl_fob) DESC NULLS LAST, co_urf) AS rank
          FROM facts WHERE co_urf IS NOT NULL GROUP BY 1, 2, 3) LEFT JOIN urf_n USING (co_urf) WHERE rank <= 20""",
    "trade_balance_by_country": """
        SELECT co_ano, co_pais, any_value(no_pais), coalesce(sum(vl_fob) FILTER (WHERE movimentacao = 'EXPORTACAO'), 0),
               coalesce(sum(vl_fob) FILTER (WHERE movimentacao = 'IMPORTACAO'), 0),
               coalesce(sum(vl_fob) FILTER (WHERE movimentacao = 'EXPORTACAO'), 0) - coalesce(sum(vl_fob) FILTER (WHERE movimentacao = 'IMPORTACAO'), 0)
        FROM facts LEFT JOIN pais_n USING (co_pais) GROUP BY 1, 2""",
    "freight_share_by_mode": """
        SELECT co_ano, co_via, any_value(no_via), count(*), sum(vl_fob), sum(vl_frete),
               CASE WHEN sum(vl_fob) <> 0 THEN CAST(sum(vl_frete) AS DOUBLE) / CAST(sum(vl_fob) AS DOUBLE) END
        FROM facts LEFT JOIN via_n USING (co_via)
        WHERE movimentacao = 'IMPORTACAO' AND vl_fob IS NOT NULL AND vl_frete IS NOT NULL GROUP BY 1, 2""",
    "trade_by_isic_section": """
        WITH cls AS (SELECT co_ncm, min(co_isic_classe) AS c FROM ncm WHERE co_ncm IS NOT NULL GROUP BY 1),
             sec AS (SELECT co_isic_classe AS c, min(co_isic_secao) AS s FROM ncm_isic WHERE co_isic_classe IS NOT NULL GROUP BY 1),
             sn AS (SELECT co_isic_secao AS s, min(no_isic_secao) AS n FROM ncm_isic WHERE co_isic_secao IS NOT NULL GROUP BY 1)
        SELECT movimentacao, co_ano, sec.s, any_value(sn.n), count(*), sum(vl_fob)
        FROM facts LEFT JOIN cls USING (co_ncm) LEFT JOIN sec ON sec.c = cls.c LEFT JOIN sn ON sn.s = sec.s GROUP BY 1, 2, 3""",
    "top_growing_products": """
        WITH last AS (SELECT movimentacao, max(co_mes) AS m FROM facts WHERE co_ano = 2023 GROUP BY 1),
        g AS (SELECT f.movimentacao, co_ncm, coalesce(sum(vl_fob) FILTER (WHERE co_ano = 2022), 0) AS a,
                     coalesce(sum(vl_fob) FILTER (WHERE co_ano = 2023), 0) AS b
              FROM facts f JOIN last l ON f.movimentacao = l.movimentacao
              WHERE co_ano IN (2022, 2023) AND co_mes <= l.m AND co_ncm IS NOT NULL GROUP BY 1, 2),
        r AS (SELECT *, b - a AS growth, row_number() OVER (PARTITION BY movimentacao ORDER BY b - a DESC, co_ncm) AS rank FROM g)
        SELECT movimentacao, CAST(rank AS INTEGER), co_ncm, no_ncm_por, a, b, growth FROM r LEFT JOIN ncm_n USING (co_ncm) WHERE rank <= 20""",
    "unit_value_index_by_chapter": """
        WITH last AS (SELECT movimentacao, max(co_mes) AS m FROM facts WHERE co_ano = 2023 GROUP BY 1),
        p AS (SELECT f.movimentacao, co_ncm,
                     sum(vl_fob) FILTER (WHERE co_ano = 2022) AS fa, sum(kg_liquido) FILTER (WHERE co_ano = 2022) AS ka,
                     sum(vl_fob) FILTER (WHERE co_ano = 2023) AS fb, sum(kg_liquido) FILTER (WHERE co_ano = 2023) AS kb
              FROM facts f JOIN last l ON f.movimentacao = l.movimentacao
              WHERE co_ano IN (2022, 2023) AND co_mes <= l.m AND co_ncm IS NOT NULL AND vl_fob IS NOT NULL AND kg_liquido IS NOT NULL
              GROUP BY 1, 2)
        SELECT movimentacao, substr(co_ncm, 1, 2), count(*),
               CASE WHEN sum(CAST(fa AS DOUBLE)) <> 0 THEN sum(CAST(fb AS DOUBLE) / CAST(kb AS DOUBLE) * CAST(ka AS DOUBLE)) / sum(CAST(fa AS DOUBLE)) END
        FROM p WHERE ka > 0 AND kb > 0 GROUP BY 1, 2""",
}

SQL["lookup_key_check"] = """
        SELECT movimentacao, link, fact_lines, matched, joined, matched = fact_lines AND joined = fact_lines FROM (
        SELECT movimentacao, 'co_pais' AS link, count(*) AS fact_lines, count(*) FILTER (WHERE r > 0) AS matched,
               coalesce(sum(r), 0) AS joined
        FROM facts LEFT JOIN (SELECT co_pais AS code, count(*) AS r FROM pais WHERE co_pais IS NOT NULL GROUP BY 1) k ON k.code = facts.co_pais
        GROUP BY 1
        UNION ALL SELECT movimentacao, 'co_urf' AS link, count(*) AS fact_lines, count(*) FILTER (WHERE r > 0) AS matched,
               coalesce(sum(r), 0) AS joined
        FROM facts LEFT JOIN (SELECT co_urf AS code, count(*) AS r FROM urf WHERE co_urf IS NOT NULL GROUP BY 1) k ON k.code = facts.co_urf
        GROUP BY 1
        UNION ALL SELECT movimentacao, 'co_via' AS link, count(*) AS fact_lines, count(*) FILTER (WHERE r > 0) AS matched,
               coalesce(sum(r), 0) AS joined
        FROM facts LEFT JOIN (SELECT co_via AS code, count(*) AS r FROM via WHERE co_via IS NOT NULL GROUP BY 1) k ON k.code = facts.co_via
        GROUP BY 1
        UNION ALL SELECT movimentacao, 'co_ncm' AS link, count(*) AS fact_lines, count(*) FILTER (WHERE r > 0) AS matched,
               coalesce(sum(r), 0) AS joined
        FROM facts LEFT JOIN (SELECT co_ncm AS code, count(*) AS r FROM ncm WHERE co_ncm IS NOT NULL GROUP BY 1) k ON k.code = facts.co_ncm
        GROUP BY 1
        UNION ALL SELECT movimentacao, 'co_unid' AS link, count(*) AS fact_lines, count(*) FILTER (WHERE r > 0) AS matched,
               coalesce(sum(r), 0) AS joined
        FROM facts LEFT JOIN (SELECT co_unid AS code, count(*) AS r FROM unidade WHERE co_unid IS NOT NULL GROUP BY 1) k ON k.code = facts.co_unid
        GROUP BY 1
        UNION ALL SELECT movimentacao, 'sg_uf_ncm' AS link, count(*) AS fact_lines, count(*) FILTER (WHERE r > 0) AS matched,
               coalesce(sum(r), 0) AS joined
        FROM facts LEFT JOIN (SELECT sg_uf AS code, count(*) AS r FROM uf WHERE sg_uf IS NOT NULL GROUP BY 1) k ON k.code = facts.sg_uf_ncm
        GROUP BY 1
        UNION ALL SELECT movimentacao, 'ncm.co_sh6', count(*), count(*) FILTER (WHERE r > 0), coalesce(sum(r), 0)
        FROM facts LEFT JOIN (SELECT n.co_ncm AS code, sum(coalesce(t.r, 0)) AS r FROM ncm n
                              LEFT JOIN (SELECT co_sh6, count(*) AS r FROM ncm_sh WHERE co_sh6 IS NOT NULL GROUP BY 1) t USING (co_sh6)
                              WHERE n.co_ncm IS NOT NULL GROUP BY 1) k ON k.code = facts.co_ncm
        GROUP BY 1
        UNION ALL SELECT movimentacao, 'ncm.co_isic_classe', count(*), count(*) FILTER (WHERE r > 0), coalesce(sum(r), 0)
        FROM facts LEFT JOIN (SELECT n.co_ncm AS code, sum(coalesce(t.r, 0)) AS r FROM ncm n
                              LEFT JOIN (SELECT co_isic_classe, count(*) AS r FROM ncm_isic WHERE co_isic_classe IS NOT NULL GROUP BY 1) t USING (co_isic_classe)
                              WHERE n.co_ncm IS NOT NULL GROUP BY 1) k ON k.code = facts.co_ncm
        GROUP BY 1)"""

SQL["orphan_codes_report"] = """
        SELECT movimentacao, 'co_pais' AS code_column, co_pais AS code, count(*) AS lines, sum(vl_fob) AS fob FROM facts
        WHERE co_pais IS NOT NULL AND co_pais NOT IN (SELECT co_pais FROM pais WHERE co_pais IS NOT NULL) GROUP BY 1, 2, 3
        UNION ALL SELECT movimentacao, 'co_urf' AS code_column, co_urf AS code, count(*) AS lines, sum(vl_fob) AS fob FROM facts
        WHERE co_urf IS NOT NULL AND co_urf NOT IN (SELECT co_urf FROM urf WHERE co_urf IS NOT NULL) GROUP BY 1, 2, 3
        UNION ALL SELECT movimentacao, 'co_via' AS code_column, co_via AS code, count(*) AS lines, sum(vl_fob) AS fob FROM facts
        WHERE co_via IS NOT NULL AND co_via NOT IN (SELECT co_via FROM via WHERE co_via IS NOT NULL) GROUP BY 1, 2, 3
        UNION ALL SELECT movimentacao, 'co_ncm' AS code_column, co_ncm AS code, count(*) AS lines, sum(vl_fob) AS fob FROM facts
        WHERE co_ncm IS NOT NULL AND co_ncm NOT IN (SELECT co_ncm FROM ncm WHERE co_ncm IS NOT NULL) GROUP BY 1, 2, 3
        UNION ALL SELECT movimentacao, 'co_unid' AS code_column, co_unid AS code, count(*) AS lines, sum(vl_fob) AS fob FROM facts
        WHERE co_unid IS NOT NULL AND co_unid NOT IN (SELECT co_unid FROM unidade WHERE co_unid IS NOT NULL) GROUP BY 1, 2, 3
        UNION ALL SELECT movimentacao, 'sg_uf_ncm' AS code_column, sg_uf_ncm AS code, count(*) AS lines, sum(vl_fob) AS fob FROM facts
        WHERE sg_uf_ncm IS NOT NULL AND sg_uf_ncm NOT IN (SELECT sg_uf FROM uf WHERE sg_uf IS NOT NULL) GROUP BY 1, 2, 3"""

SQL["product_dimension"] = """
        WITH n AS (SELECT co_ncm, min(no_ncm_por) AS no_ncm_por, min(co_unid) AS co_unid, min(co_sh6) AS co_sh6,
                          min(co_isic_classe) AS co_isic_classe FROM ncm WHERE co_ncm IS NOT NULL GROUP BY 1),
             u AS (SELECT co_unid, min(no_unid) AS no_unid, min(sg_unid) AS sg_unid FROM unidade WHERE co_unid IS NOT NULL GROUP BY 1),
             h AS (SELECT co_sh6, min(no_sh6_por) AS a, min(co_sh4) AS b, min(no_sh4_por) AS c, min(co_sh2) AS d, min(no_sh2_por) AS e
                   FROM ncm_sh WHERE co_sh6 IS NOT NULL GROUP BY 1),
             i AS (SELECT co_isic_classe, min(no_isic_classe) AS a, min(co_isic_secao) AS b, min(no_isic_secao) AS c
                   FROM ncm_isic WHERE co_isic_classe IS NOT NULL GROUP BY 1)
        SELECT n.co_ncm, n.no_ncm_por, n.co_unid, u.no_unid, u.sg_unid, n.co_sh6, h.a, h.b, h.c, h.d, h.e, n.co_isic_classe, i.a, i.b, i.c
        FROM n LEFT JOIN u USING (co_unid) LEFT JOIN h USING (co_sh6) LEFT JOIN i USING (co_isic_classe)"""

SQL["country_dimension"] = """
        WITH p AS (SELECT co_pais, min(no_pais) AS no_pais FROM pais WHERE co_pais IS NOT NULL GROUP BY 1)
        SELECT p.co_pais, p.no_pais, coalesce(list(l.co_bloco ORDER BY l.co_bloco) FILTER (WHERE l.co_bloco IS NOT NULL), []),
               coalesce(list(l.no_bloco ORDER BY l.co_bloco) FILTER (WHERE l.co_bloco IS NOT NULL), [])
        FROM p LEFT JOIN links l USING (co_pais) GROUP BY 1, 2"""


@pytest.mark.parametrize("scale", scales())
@pytest.mark.parametrize("name", sorted(SQL))
def test_lookup_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    con = connection(folder)
    ctes = ", ".join(f"{k} AS ({v})" for k, v in NAMES.items())
    expected = con.execute(f"WITH {facts_cte()}, {ctes} SELECT * FROM ({SQL[name]}) AS q").fetchall()
    got = getattr(reports, name)(spark, folder).collect()
    problem = diff(got, expected)
    assert not problem, problem


@pytest.mark.parametrize("scale", scales())
def test_lookup_parse_report_matches_csv_module(spark, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    bodies = dict(con.execute(
        f"SELECT file_name, body FROM read_parquet('{os.path.join(folder, 'landed_files.parquet')}') WHERE body IS NOT NULL"
    ).fetchall())
    keys = {"PAIS_BLOCO.csv": ("CO_PAIS", "CO_BLOCO")}
    expected = {}
    for _, (file_name, cols) in LOOKUPS.items():
        rows = list(csv.reader(io.StringIO(bodies[file_name], newline=""), delimiter=";"))
        header, data = rows[0], [r for r in rows[1:] if r]
        key = keys.get(file_name, (cols[0],))
        idx = [header.index(k) if k in header else None for k in key]
        values = [tuple((r[i] if i is not None and i < len(r) and r[i] != "" else None) for i in idx) for r in data]
        distinct = {v for v in values if all(x is not None for x in v)}
        expected[file_name] = (
            len(data),
            [c for c in cols if c not in header],
            sum(1 for v in values if v[0] is None),
            len(data) - len(distinct),
            [h for h in header if h and h not in cols],
        )
    got = {r.file_name: (r.records, r.missing_columns, r.null_keys, r.duplicate_keys, r.extra_columns)
           for r in reports.lookup_parse_report(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", scales())
def test_validate_fact_files(spark, scale):
    from tradeload.plans.sql import oracle_queries

    folder = data_dir(scale)
    con = connection(folder)
    bad = Counter(r[0] for r in con.execute(oracle_queries()["quarantine_fact_lines"]).fetchall())
    lines = Counter(dict(con.execute(
        "SELECT src_file, count(*) FROM export_lines GROUP BY 1 UNION ALL SELECT src_file, count(*) FROM import_lines GROUP BY 1"
    ).fetchall()))
    landed = con.execute(
        "SELECT file_name, header FROM landed_files WHERE regexp_full_match(file_name, '(EXP|IMP)_[0-9]{4}[.]csv')"
    ).fetchall()
    expected = {}
    for name, header in landed:
        flow = EXPORT if name.startswith("EXP") else IMPORT
        ok = header == EXPECTED_HEADER[flow]
        expected[name] = (flow, int(name[4:8]), ok, lines.get(name, 0), bad.get(name, 0),
                          ok and bad.get(name, 0) == 0 and not header.lstrip().startswith("<"))
    got = {r.file_name: (r.flow, r.file_year, r.header_ok, r.line_count, r.bad_lines, r.loadable)
           for r in reports.validate_fact_files(spark, folder).collect()}
    assert got == expected
