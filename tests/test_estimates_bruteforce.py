"""Reports without a SQL statement, checked against brute-force pandas/numpy versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import duckdb_rows
from tests.conftest import data_dir, scales
from tradeload.plans import reports
from tradeload.plans.sql import facts_cte

SCALES = scales()


def facts_frame(folder: str) -> pd.DataFrame:
    cols = ["src_file", "line_no", "movimentacao", "co_ano", "co_mes", "co_ncm", "co_unid", "co_pais", "sg_uf_ncm",
            "co_via", "co_urf", "qt_estat", "kg_liquido", "vl_fob", "vl_frete", "vl_seguro"]
    rows = duckdb_rows(folder, "WITH " + facts_cte() + " SELECT * FROM facts")
    df = pd.DataFrame(rows, columns=cols)
    for c in ["co_ano", "qt_estat", "kg_liquido", "vl_fob", "vl_frete", "vl_seguro"]:
        df[c] = df[c].astype(object)
    df["co_ano"] = df["co_ano"].map(lambda y: None if y is None or (isinstance(y, float) and math.isnan(y)) else int(y))
    return df


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    folder = data_dir(request.param)
    return folder, facts_frame(folder)


def unit_values(f: pd.DataFrame) -> pd.DataFrame:
    v = f[f.co_ncm.notna() & f.vl_fob.notna() & f.kg_liquido.notna()].copy()
    v = v[v.kg_liquido.map(lambda x: x > 0)]
    v["u"] = v.vl_fob.astype(float) / v.kg_liquido.astype(float)
    return v


def test_unit_value_outliers(spark, case):
    folder, f = case
    v = unit_values(f)
    expected = set()
    for _, g in v.groupby(["movimentacao", "co_ano", "co_ncm"], dropna=False):
        if len(g) < 5:
            continue
        med = float(np.median(g.u))
        dev = (g.u - med).abs()
        mad = float(np.median(dev))
        if mad <= 0:
            continue
        for (_, r), d in zip(g.iterrows(), dev):
            if d / mad > 10:
                expected.add((r.src_file, r.line_no))
    got = reports.unit_value_outliers(spark, folder).collect()
    assert {(r.src_file, r.line_no) for r in got} == expected


def test_stratified_line_sample(spark, case):
    folder, _ = case
    lines = pd.DataFrame(
        duckdb_rows(folder, "SELECT src_file, line_no, co_mes FROM export_lines UNION ALL SELECT src_file, line_no, co_mes FROM import_lines"),
        columns=["src_file", "line_no", "co_mes"],
    )
    sizes = lines.fillna({"co_mes": "<null>"}).groupby(["src_file", "co_mes"]).size()
    got = pd.DataFrame([r.asDict() for r in reports.stratified_line_sample(spark, folder).collect()])
    got["co_mes"] = got["co_mes"].fillna("<null>")
    assert not got.duplicated(["src_file", "line_no"]).any()
    counts = got.groupby(["src_file", "co_mes"]).size()
    for key, n in sizes.items():
        assert counts.get(key, 0) == math.ceil(n / 100), key
    merged = got.merge(lines.fillna({"co_mes": "<null>"}), on=["src_file", "line_no", "co_mes"])
    assert len(merged) == len(got)
    assert (got.set_index(["src_file", "co_mes"]).stratum_lines == sizes.reindex(got.set_index(["src_file", "co_mes"]).index).values).all()


def test_approx_unit_value_quantiles(spark, case):
    folder, f = case
    v = unit_values(f)
    v["co_sh2"] = v.co_ncm.str[:2]
    got = {(r.movimentacao, r.co_sh2): r for r in reports.approx_unit_value_quantiles(spark, folder).collect()}
    groups = v.groupby(["movimentacao", "co_sh2"])
    assert set(got) == set(groups.groups)
    for key, g in groups:
        vals = np.sort(g.u.to_numpy())
        n = len(vals)
        assert got[key]["values"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = got[key][col]
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == value)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= tol, (key, col)


def test_approx_distinct_products(spark, case):
    folder, f = case
    v = f[f.co_pais.notna() & f.co_ncm.notna()]
    exact = v.groupby(["movimentacao", "co_ano", "co_pais"], dropna=False).agg(p=("co_ncm", "nunique"), n=("co_ncm", "size"))
    got = {(r.movimentacao, r.co_ano, r.co_pais): r for r in reports.approx_distinct_products_per_country(spark, folder).collect()}
    assert len(got) == len(exact)
    for key, row in exact.iterrows():
        key = tuple(None if isinstance(x, float) and math.isnan(x) else x for x in key)
        assert got[key].lines == row.n
        assert abs(got[key].products - row.p) <= 0.05 * row.p


def test_approx_heavy_partner_products(spark, case):
    folder, f = case
    v = f[f.co_pais.notna() & f.co_ncm.notna()]
    got = {(r.movimentacao, r.co_pais, r.co_ncm): r.lines for r in reports.approx_heavy_partner_products(spark, folder).collect()}
    for flow, g in v.groupby("movimentacao"):
        total = len(g)
        counts = g.groupby(["co_pais", "co_ncm"]).size()
        for (pais, ncm), n in counts.items():
            key = (flow, pais, ncm)
            if n >= 0.001 * total:
                assert key in got and abs(got[key] - n) <= 0.0001 * total
            if n < 0.0009 * total:
                assert key not in got


def advantage(f: pd.DataFrame) -> pd.DataFrame:
    e = f[(f.movimentacao == "EXPORTACAO") & (f.co_ano == 2022) & f.sg_uf_ncm.notna() & f.co_ncm.notna() & f.vl_fob.notna()].copy()
    e["p"] = e.co_ncm.str[:4]
    e["x"] = e.vl_fob.astype(float)
    x = e.groupby(["sg_uf_ncm", "p"]).x.sum().reset_index()
    xs = x.groupby("sg_uf_ncm").x.sum()
    xp = x.groupby("p").x.sum()
    tot = x.x.sum()
    x["rca"] = (x.x / x.sg_uf_ncm.map(xs)) / (x.p.map(xp) / tot)
    return x[x.x > 0]


def test_revealed_comparative_advantage(spark, case):
    folder, f = case
    x = advantage(f)
    got = {(r.sg_uf_ncm, r.co_sh4): r.rca for r in reports.revealed_comparative_advantage(spark, folder).collect()}
    assert len(got) == len(x)
    for r in x.itertuples():
        assert got[(r.sg_uf_ncm, r.p)] == pytest.approx(r.rca, rel=1e-9)


def _eig2(mat: np.ndarray):
    values, vectors = np.linalg.eig(mat)
    order = np.argsort(-values.real)
    return values.real[order], vectors.real[:, order]


def test_complexity_indices(spark, case):
    folder, f = case
    x = advantage(f)
    m = x[x.rca >= 1]
    states = sorted(m.sg_uf_ncm.unique())
    prods = sorted(m.p.unique())
    mat = np.zeros((len(states), len(prods)))
    for r in m.itertuples():
        mat[states.index(r.sg_uf_ncm), prods.index(r.p)] = 1
    ks, kp = mat.sum(1), mat.sum(0)
    w = (mat / ks[:, None]) @ (mat / kp[None, :]).T
    values, vectors = _eig2(w)
    eci = vectors[:, 1]
    eci = (eci - eci.mean()) / eci.std()
    if np.corrcoef(eci, ks)[0, 1] < 0:
        eci = -eci
    got = {r.sg_uf_ncm: r for r in reports.state_complexity_index(spark, folder).collect()}
    assert sorted(got) == states
    for s, e, k in zip(states, eci, ks):
        assert got[s].diversity == k
        assert got[s].eci == pytest.approx(e, abs=1e-6)
    v = (mat.T / kp[:, None]) @ (mat / ks[:, None])
    pv, pvec = _eig2(v)
    pci = pvec[:, 1]
    pci = (pci - pci.mean()) / pci.std()
    if np.corrcoef(pci, kp)[0, 1] > 0:
        pci = -pci
    gotp = {r.co_sh4: r for r in reports.product_complexity_index(spark, folder).collect()}
    assert sorted(gotp) == prods
    for p, e, k in zip(prods, pci, kp):
        assert gotp[p].ubiquity == k
        assert gotp[p].pci == pytest.approx(e, abs=1e-6)


def test_product_proximity(spark, case):
    folder, f = case
    x = advantage(f)
    m = x[x.rca >= 1]
    kp = m.groupby("p").size()
    pairs = m.merge(m, on="sg_uf_ncm")
    pairs = pairs[pairs.p_x < pairs.p_y].groupby(["p_x", "p_y"]).size()
    got = {(r.co_sh4_a, r.co_sh4_b): r for r in reports.product_proximity(spark, folder).collect()}
    assert len(got) == len(pairs)
    for (a, b), n in pairs.items():
        assert got[(a, b)].shared == n
        assert got[(a, b)].proximity == pytest.approx(n / max(kp[a], kp[b]))


def test_weight_value_regression_and_imputation(spark, case):
    folder, f = case
    t = f[f.co_ncm.notna() & f.vl_fob.map(lambda v: v is not None and v > 0) & f.kg_liquido.map(lambda v: v is not None and v > 0)].copy()
    t["co_sh2"] = t.co_ncm.str[:2]
    t["x"] = np.log(t.vl_fob.astype(float))
    t["y"] = np.log(t.kg_liquido.astype(float))
    expected = {}
    for key, g in t.groupby(["movimentacao", "co_sh2"]):
        if len(g) < 10 or g.x.min() == g.x.max():
            continue
        b, a = np.polyfit(g.x, g.y, 1)
        expected[key] = (len(g), a, b)
    got = {(r.movimentacao, r.co_sh2): r for r in reports.weight_value_regression(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (n, a, b) in expected.items():
        assert got[key].n == n
        assert got[key].a == pytest.approx(a, rel=1e-6, abs=1e-9)
        assert got[key].b == pytest.approx(b, rel=1e-6, abs=1e-9)
    miss = f[f.kg_liquido.isna() & f.co_ncm.notna() & f.vl_fob.map(lambda v: v is not None and v > 0)]
    imputed = {(r.src_file, r.line_no): r.kg_imputed for r in reports.impute_missing_weights(spark, folder).collect()}
    assert len(imputed) == len(miss)
    for r in miss.itertuples():
        model = expected.get((r.movimentacao, r.co_ncm[:2]))
        value = imputed[(r.src_file, r.line_no)]
        if model is None:
            assert value is None
        else:
            assert value == pytest.approx(math.exp(model[1] + model[2] * math.log(float(r.vl_fob))), rel=1e-6)
