WITH /*FACTS*/, s AS (
  SELECT movimentacao, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         vl_frete, vl_seguro, 1 AS d FROM facts
  UNION ALL
  SELECT 'EXPORTACAO', co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS DECIMAL(18,4)), -1 FROM stored_exports WHERE co_ano IN (2022, 2023)
  UNION ALL
  SELECT 'IMPORTACAO', co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         vl_frete, vl_seguro, -1 FROM stored_imports WHERE co_ano IN (2022, 2023)),
g AS (SELECT movimentacao, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
             vl_frete, vl_seguro, sum(d) AS delta FROM s GROUP BY ALL)
SELECT movimentacao, CASE WHEN delta > 0 THEN 'source_only' ELSE 'stored_only' END AS side,
       co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob, vl_frete, vl_seguro,
       abs(delta) AS copies
FROM g WHERE delta <> 0
