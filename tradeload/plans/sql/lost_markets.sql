WITH /*FACTS*/, p AS (
  SELECT movimentacao, co_pais, co_ncm, count(*) FILTER (WHERE co_ano = 2023) AS l23,
         count(*) FILTER (WHERE co_ano = 2022) AS lines_2022, sum(vl_fob) FILTER (WHERE co_ano = 2022) AS fob_2022
  FROM facts WHERE co_pais IS NOT NULL AND co_ncm IS NOT NULL GROUP BY ALL)
SELECT movimentacao, co_pais, co_ncm, lines_2022, fob_2022 FROM p WHERE lines_2022 > 0 AND l23 = 0
