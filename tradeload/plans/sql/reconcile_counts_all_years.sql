WITH src AS (
  SELECT 'EXPORTACAO' AS movimentacao, CAST(regexp_extract(src_file, '_([0-9]{4})\.csv$', 1) AS SMALLINT) AS co_ano, count(*) AS n FROM export_lines GROUP BY ALL
  UNION ALL
  SELECT 'IMPORTACAO', CAST(regexp_extract(src_file, '_([0-9]{4})\.csv$', 1) AS SMALLINT), count(*) FROM import_lines GROUP BY ALL),
sto AS (
  SELECT 'EXPORTACAO' AS movimentacao, co_ano, count(*) AS n FROM stored_exports GROUP BY ALL
  UNION ALL SELECT 'IMPORTACAO', co_ano, count(*) FROM stored_imports GROUP BY ALL)
SELECT coalesce(src.movimentacao, sto.movimentacao) AS movimentacao, coalesce(src.co_ano, sto.co_ano) AS co_ano,
       coalesce(src.n, 0) AS source_rows, coalesce(sto.n, 0) AS stored_rows, coalesce(src.n, 0) - coalesce(sto.n, 0) AS diff
FROM src FULL JOIN sto ON src.movimentacao = sto.movimentacao AND src.co_ano IS NOT DISTINCT FROM sto.co_ano
