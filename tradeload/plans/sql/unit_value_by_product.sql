WITH /*FACTS*/
SELECT movimentacao, co_ano, co_ncm, count(*) AS lines, sum(vl_fob) AS fob, sum(kg_liquido) AS kg,
       CASE WHEN sum(kg_liquido) <> 0 THEN CAST(sum(vl_fob) AS DOUBLE) / CAST(sum(kg_liquido) AS DOUBLE) END AS unit_value
FROM facts WHERE co_ncm IS NOT NULL AND vl_fob IS NOT NULL AND kg_liquido IS NOT NULL
GROUP BY ALL
