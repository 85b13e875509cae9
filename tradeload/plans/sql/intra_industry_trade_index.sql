WITH /*FACTS*/, g AS (
  SELECT co_ano, co_pais, substr(co_ncm, 1, 4) AS co_sh4,
         coalesce(sum(vl_fob) FILTER (WHERE movimentacao = 'EXPORTACAO'), 0) AS x,
         coalesce(sum(vl_fob) FILTER (WHERE movimentacao = 'IMPORTACAO'), 0) AS m
  FROM facts WHERE co_pais IS NOT NULL AND co_ncm IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN x + m <> 0 THEN 1 - abs(CAST(x AS DOUBLE) - CAST(m AS DOUBLE)) / CAST(x + m AS DOUBLE) END AS gl FROM g
