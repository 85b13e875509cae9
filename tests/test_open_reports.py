"""Reports whose output is not fixed exactly: structural and held-out checks."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.compare import duckdb_rows
from tests.conftest import data_dir
from tradeload.plans import reports
from tradeload.plans.sql import facts_cte


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_partner_clusters_cover_each_partner_once(spark, folder):
    rows = reports.partner_clusters(spark, folder).collect()
    keys = Counter((r.movimentacao, r.co_pais) for r in rows)
    assert keys and max(keys.values()) == 1
    expected = duckdb_rows(folder, "WITH " + facts_cte() + """
        SELECT DISTINCT movimentacao, co_pais FROM facts WHERE co_pais IS NOT NULL AND co_ncm IS NOT NULL AND vl_fob > 0""")
    assert set(keys) == {tuple(r) for r in expected}
    assert all(0 <= r.cluster < 6 and 0 < r.main_share <= 1 for r in rows)
    # Partners sharing a main chapter with a dominant share tend to share a cluster.
    assert len({r.cluster for r in rows}) > 1


def test_anomaly_scores_match_a_brute_force_profile(spark, folder):
    rows = reports.unit_value_anomaly_scores(spark, folder).collect()
    n = duckdb_rows(folder, "WITH " + facts_cte() + " SELECT count(*) FROM facts")[0][0]
    assert len(rows) == n and len({(r.src_file, r.line_no) for r in rows}) == n
    assert all(r.score >= 0 for r in rows)
    # Value profile of past years, recomputed in plain Python from the stored rows.
    past = duckdb_rows(folder, """
        SELECT movimentacao, co_ncm, vl_fob, kg_liquido FROM stored_exports WHERE co_ano < 2022 AND co_ncm IS NOT NULL
        UNION ALL
        SELECT movimentacao, co_ncm, vl_fob, kg_liquido FROM stored_imports WHERE co_ano < 2022 AND co_ncm IS NOT NULL""")
    logs = {}
    for flow, ncm, fob, kg in past:
        if fob is not None and kg is not None and fob > 0 and kg > 0:
            logs.setdefault((flow, ncm), []).append(math.log(float(fob) / float(kg)))
    stats = {}
    for key, xs in logs.items():
        mu = sum(xs) / len(xs)
        stats[key] = (mu, math.sqrt(sum((x - mu) ** 2 for x in xs) / len(xs)))
    lines = {(r[0], r[1]): r for r in duckdb_rows(folder, "WITH " + facts_cte() + " SELECT src_file, line_no, movimentacao, co_ncm, vl_fob, kg_liquido, co_via, co_urf, co_pais FROM facts")}
    hist = duckdb_rows(folder, """
        SELECT movimentacao, co_ncm, co_via, co_urf, co_pais FROM stored_exports WHERE co_ano < 2022
        UNION ALL SELECT movimentacao, co_ncm, co_via, co_urf, co_pais FROM stored_imports WHERE co_ano < 2022""")
    per_flow, per_product, per_route, per_partner = Counter(), Counter(), Counter(), Counter()
    for flow, ncm, via, urf, pais in hist:
        per_flow[flow] += 1
        if ncm is None:
            continue
        per_product[(flow, ncm)] += 1
        if via is not None and urf is not None:
            per_route[(flow, ncm, via, urf)] += 1
        if pais is not None:
            per_partner[(flow, ncm, pais)] += 1

    def surprise(count, n_p, flow):
        if count and n_p:
            return -math.log((count + 0.5) / (n_p + 1.0))
        return math.log(per_flow[flow] + 1.0) if per_flow[flow] else 0.0

    for r in rows:
        _, _, flow, ncm, fob, kg, via, urf, pais = lines[(r.src_file, r.line_no)]
        n_p = per_product.get((flow, ncm))
        assert r.route_surprise == pytest.approx(surprise(per_route.get((flow, ncm, via, urf)), n_p, flow))
        assert r.partner_surprise == pytest.approx(surprise(per_partner.get((flow, ncm, pais)), n_p, flow))
        mu, sd = stats.get((flow, ncm), (None, None))
        if mu is None or not sd or fob is None or kg is None or fob <= 0 or kg <= 0:
            assert r.value_z == 0.0
        else:
            assert r.value_z == pytest.approx(abs(math.log(float(fob) / float(kg)) - mu) / sd, rel=1e-6, abs=1e-9)


def test_forecast_covers_unpublished_months(spark, folder):
    rows = reports.forecast_monthly_exports(spark, folder).collect()
    last = duckdb_rows(folder, "SELECT max(co_mes) FROM export_lines WHERE src_file = 'EXP_2023.csv'")[0][0]
    assert rows and all(r.co_mes > last and r.co_ano == 2023 for r in rows)
    assert all(r.forecast_fob >= 0 and r.published_months == int(last) for r in rows)
    assert len({(r.co_sh2, r.co_mes) for r in rows}) == len(rows)


def test_forecast_backtest_beats_the_seasonal_average_on_held_out_months(spark, folder):
    rows = reports.forecast_backtest(spark, folder).collect()
    assert rows and all(r.months >= 1 and r.abs_error >= 0 for r in rows)
    # Judged on the total of the held-out months: single chapter-months are
    # heavy-tailed, so a summed absolute error favours predicting near zero.
    actual = sum(r.actual_fob for r in rows)
    forecast_error = abs(sum(r.forecast_fob for r in rows) - actual)
    assert forecast_error < abs(sum(r.seasonal_fob for r in rows) - actual)
    assert forecast_error < 0.25 * actual
