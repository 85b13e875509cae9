WITH l AS (SELECT src_file, co_pais, co_ncm FROM export_lines UNION ALL SELECT src_file, co_pais, co_ncm FROM import_lines),
t AS (SELECT src_file, count(*) AS lines FROM l GROUP BY 1),
p AS (SELECT src_file, co_pais, count(*) AS n, row_number() OVER (PARTITION BY src_file ORDER BY count(*) DESC, co_pais) AS r
      FROM l WHERE co_pais IS NOT NULL GROUP BY 1, 2),
m AS (SELECT src_file, co_ncm, count(*) AS n, row_number() OVER (PARTITION BY src_file ORDER BY count(*) DESC, co_ncm) AS r
      FROM l WHERE co_ncm IS NOT NULL GROUP BY 1, 2)
SELECT t.src_file, t.lines, p.co_pais AS top_pais, p.n / t.lines AS top_pais_share, m.co_ncm AS top_ncm, m.n / t.lines AS top_ncm_share
FROM t LEFT JOIN p ON p.src_file = t.src_file AND p.r = 1 LEFT JOIN m ON m.src_file = t.src_file AND m.r = 1
