"""Block-wise ordered scans against a plain sequential scan (lines made up for the test)."""

from __future__ import annotations

import random

from tradeload.operators.ordered import prior_running_max
from tradeload.operators.quality import late_lines_report
from tradeload.schema import EXPORT, IMPORT, raw_line_schema


def _file(rnd, name, n):
    rows, no = [], 0
    for i in range(n):
        no += rnd.choice([1, 1, 2, 9, 40])          # gaps: line numbers are not contiguous
        month = f"{min(12, 1 + i * 12 // n):02d}" if rnd.random() > 0.1 else f"{rnd.randint(1, 12):02d}"
        rows.append((name, no, month if rnd.random() > 0.05 else None))
    return rows


def test_prior_running_max_across_blocks(spark):
    rnd = random.Random(11)
    rows = _file(rnd, "A.csv", 500) + _file(rnd, "B.csv", 37)
    df = spark.createDataFrame(rows, "src_file string, line_no long, co_mes string")
    for block in (1, 7, 64, 1 << 20):
        got = {(r.src_file, r.line_no): r.prior for r in prior_running_max(df, ["src_file"], "line_no", "co_mes", "prior", block).collect()}
        for name in ("A.csv", "B.csv"):
            best = None
            for _, no, month in sorted(r for r in rows if r[0] == name):
                assert got[(name, no)] == best, (block, name, no)
                if month is not None and (best is None or month > best):
                    best = month


def test_late_lines_report_same_for_any_block_size(spark):
    rnd = random.Random(5)
    ex = [(f, no, "2023", m, "00001616", "11", "004", "SP", "01", "0000079", "1", "1", "1")
          for f, no, m in _file(rnd, "EXP_2023.csv", 300)]
    im = [(f, no, "2023", m, "00001616", "11", "004", "SP", "01", "0000079", "1", "1", "1", "1", "1")
          for f, no, m in _file(rnd, "IMP_2023.csv", 200)]
    exdf = spark.createDataFrame(ex, raw_line_schema(EXPORT))
    imdf = spark.createDataFrame(im, raw_line_schema(IMPORT))
    results = [sorted(tuple(r) for r in late_lines_report(exdf, imdf, block).collect()) for block in (3, 50, 1 << 20)]
    assert results[0] == results[1] == results[2]
    expected = {}
    for rows in (ex, im):
        best = None
        for r in sorted(rows, key=lambda r: r[1]):
            if r[3] is None:
                continue
            lines, late = expected.get((r[0], r[3]), (0, 0))
            expected[(r[0], r[3])] = (lines + 1, late + (1 if best is not None and best > r[3] else 0))
            best = r[3] if best is None or r[3] > best else best
    assert {(a, b): (c, d) for a, b, c, d in results[0]} == expected
