WITH /*FACTS*/, m AS (
  SELECT movimentacao, co_ano, co_mes, sum(vl_fob) AS fob FROM facts WHERE co_mes IS NOT NULL GROUP BY ALL)
SELECT *, sum(fob) OVER (PARTITION BY movimentacao, co_ano ORDER BY co_mes) AS ytd_fob FROM m
