WITH /*FACTS*/, p AS (
  SELECT movimentacao, co_pais, co_ncm, count(*) FILTER (WHERE co_ano = 2022) AS l22,
         count(*) FILTER (WHERE co_ano = 2023) AS lines_2023, sum(vl_fob) FILTER (WHERE co_ano = 2023) AS fob_2023
  FROM facts WHERE co_pais IS NOT NULL AND co_ncm IS NOT NULL GROUP BY ALL)
SELECT movimentacao, co_pais, co_ncm, lines_2023, fob_2023 FROM p WHERE lines_2023 > 0 AND l22 = 0
