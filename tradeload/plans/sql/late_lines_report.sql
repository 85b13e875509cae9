WITH l AS (
  SELECT src_file, line_no, co_mes FROM export_lines WHERE co_mes IS NOT NULL
  UNION ALL SELECT src_file, line_no, co_mes FROM import_lines WHERE co_mes IS NOT NULL),
s AS (SELECT *, max(co_mes) OVER (PARTITION BY src_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM l)
SELECT src_file, co_mes, count(*) AS lines, count(*) FILTER (WHERE prior > co_mes) AS late_lines FROM s GROUP BY ALL
