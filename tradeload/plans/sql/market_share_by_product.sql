WITH /*FACTS*/, m AS (
  SELECT movimentacao, co_ano, co_ncm, co_pais, sum(vl_fob) AS fob FROM facts
  WHERE co_ncm IS NOT NULL AND co_pais IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(fob) OVER w <> 0 THEN CAST(fob AS DOUBLE) / CAST(sum(fob) OVER w AS DOUBLE) END AS share
FROM m WINDOW w AS (PARTITION BY movimentacao, co_ano, co_ncm)
