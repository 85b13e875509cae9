WITH /*FACTS*/, s AS (
  SELECT movimentacao, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         vl_frete, vl_seguro, 1 AS d FROM facts WHERE co_ano IN (2022, 2023)
  UNION ALL
  SELECT 'EXPORTACAO', co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS DECIMAL(18,4)), -1 FROM stored_exports WHERE co_ano IN (2022, 2023)
  UNION ALL
  SELECT 'IMPORTACAO', co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         vl_frete, vl_seguro, -1 FROM stored_imports WHERE co_ano IN (2022, 2023)),
g AS (SELECT movimentacao, co_ano, sum(d) AS delta FROM s GROUP BY movimentacao, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf,
             qt_estat, kg_liquido, vl_fob, vl_frete, vl_seguro),
grid AS (SELECT * FROM (VALUES ('EXPORTACAO'), ('IMPORTACAO')) f(movimentacao), (VALUES (2022), (2023)) y(co_ano)),
c AS (SELECT grid.movimentacao, CAST(grid.co_ano AS SMALLINT) AS co_ano,
             (SELECT count(*) FROM s WHERE s.movimentacao = grid.movimentacao AND s.co_ano = grid.co_ano AND d = 1) AS source_rows,
             (SELECT count(*) FROM s WHERE s.movimentacao = grid.movimentacao AND s.co_ano = grid.co_ano AND d = -1) AS stored_rows,
             (SELECT count(*) FROM g WHERE g.movimentacao = grid.movimentacao AND g.co_ano = grid.co_ano AND delta <> 0) AS differing
      FROM grid)
SELECT movimentacao, co_ano, source_rows, stored_rows, source_rows = stored_rows AS same_count, differing = 0 AS same_content,
       source_rows = stored_rows AND differing <> 0 AS missed_revision
FROM c
