WITH s AS (
  SELECT movimentacao, co_ano, co_mes, vl_fob, kg_liquido FROM stored_exports
  UNION ALL SELECT movimentacao, co_ano, co_mes, vl_fob, kg_liquido FROM stored_imports)
SELECT movimentacao, co_ano, count(*) AS rows, count(DISTINCT co_mes) AS months, min(co_mes) AS first_month,
       max(co_mes) AS last_month, coalesce(sum(vl_fob), 0) AS fob, coalesce(sum(kg_liquido), 0) AS kg
FROM s GROUP BY ALL
