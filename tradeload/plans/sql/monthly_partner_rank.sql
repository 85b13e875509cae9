WITH /*FACTS*/, m AS (
  SELECT movimentacao, co_ano, co_mes, co_pais, sum(vl_fob) AS fob FROM facts
  WHERE co_pais IS NOT NULL AND co_mes IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY movimentacao, co_ano, co_mes ORDER BY fob DESC NULLS LAST) AS INTEGER) AS rank FROM m
