WITH /*FACTS*/, p AS (
  SELECT movimentacao, co_ano, co_pais, co_ncm, sum(vl_fob) AS pf FROM facts
  WHERE co_ncm IS NOT NULL AND co_pais IS NOT NULL AND vl_fob IS NOT NULL GROUP BY ALL)
SELECT movimentacao, co_ano, co_pais, count(*) AS products, sum(pf) AS fob,
       CASE WHEN sum(pf) <> 0 THEN sum(CAST(pf AS DOUBLE) * CAST(pf AS DOUBLE)) / (CAST(sum(pf) AS DOUBLE) * CAST(sum(pf) AS DOUBLE)) END AS hhi
FROM p GROUP BY ALL
