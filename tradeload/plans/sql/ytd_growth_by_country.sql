WITH /*FACTS*/, last AS (
  SELECT movimentacao, max(co_mes) AS last_month FROM facts WHERE co_ano = 2023 GROUP BY 1),
w AS (SELECT f.*, l.last_month FROM facts f JOIN last l USING (movimentacao)
      WHERE f.co_ano IN (2022, 2023) AND f.co_mes <= l.last_month),
agg AS (SELECT movimentacao, co_pais, any_value(last_month) AS last_month,
               coalesce(sum(vl_fob) FILTER (WHERE co_ano = 2022), 0) AS fob_2022,
               coalesce(sum(vl_fob) FILTER (WHERE co_ano = 2023), 0) AS fob_2023
        FROM w GROUP BY movimentacao, co_pais)
SELECT *, CASE WHEN fob_2022 <> 0 THEN CAST(fob_2023 - fob_2022 AS DOUBLE) / CAST(fob_2022 AS DOUBLE) END AS growth FROM agg
