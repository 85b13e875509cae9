WITH /*FACTS*/, m AS (
  SELECT movimentacao, substr(co_ncm, 1, 2) AS co_sh2, co_mes, sum(vl_fob) AS fob FROM facts
  WHERE co_ano = 2022 AND co_ncm IS NOT NULL AND co_mes IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(fob) OVER w <> 0 THEN CAST(fob AS DOUBLE) / CAST(sum(fob) OVER w AS DOUBLE) END AS share
FROM m WINDOW w AS (PARTITION BY movimentacao, co_sh2)
