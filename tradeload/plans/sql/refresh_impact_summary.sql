WITH /*FACTS*/, s AS (
  SELECT movimentacao, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         vl_frete, vl_seguro, 1 AS d FROM facts WHERE co_ano IN (2022, 2023)
  UNION ALL
  SELECT 'EXPORTACAO', co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS DECIMAL(18,4)), -1 FROM stored_exports WHERE co_ano IN (2022, 2023)
  UNION ALL
  SELECT 'IMPORTACAO', co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         vl_frete, vl_seguro, -1 FROM stored_imports WHERE co_ano IN (2022, 2023)),
g AS (SELECT movimentacao, co_ano, vl_fob, sum(d) AS delta FROM s
      GROUP BY movimentacao, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
               vl_frete, vl_seguro),
grid AS (SELECT movimentacao, CAST(co_ano AS SMALLINT) AS co_ano FROM (VALUES ('EXPORTACAO'), ('IMPORTACAO')) f(movimentacao),
         (VALUES (2022), (2023)) y(co_ano)),
a AS (SELECT movimentacao, co_ano,
             sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS rows_added,
             sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS rows_removed,
             coalesce(sum(CASE WHEN delta > 0 THEN vl_fob * delta END), 0) AS fob_added,
             coalesce(sum(CASE WHEN delta < 0 THEN -vl_fob * delta END), 0) AS fob_removed
      FROM g GROUP BY 1, 2)
SELECT grid.movimentacao, grid.co_ano, coalesce(rows_added, 0), coalesce(rows_removed, 0), coalesce(fob_added, 0), coalesce(fob_removed, 0)
FROM grid LEFT JOIN a ON a.movimentacao = grid.movimentacao AND a.co_ano = grid.co_ano
