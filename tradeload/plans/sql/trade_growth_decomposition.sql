WITH /*FACTS*/, last AS (
  SELECT movimentacao, max(co_mes) AS last_month FROM facts WHERE co_ano = 2023 GROUP BY 1),
w AS (SELECT f.* FROM facts f JOIN last l USING (movimentacao)
      WHERE f.co_ano IN (2022, 2023) AND f.co_mes <= l.last_month
        AND co_pais IS NOT NULL AND co_ncm IS NOT NULL AND vl_fob IS NOT NULL),
p AS (SELECT movimentacao, co_pais, co_ncm,
             count(*) FILTER (co_ano = 2022) AS n0, count(*) FILTER (co_ano = 2023) AS n1,
             coalesce(sum(vl_fob) FILTER (co_ano = 2022), 0) AS f0, coalesce(sum(vl_fob) FILTER (co_ano = 2023), 0) AS f1,
             coalesce(sum(vl_fob) FILTER (co_ano = 2022 AND kg_liquido IS NOT NULL), 0) AS v0,
             coalesce(sum(vl_fob) FILTER (co_ano = 2023 AND kg_liquido IS NOT NULL), 0) AS v1,
             coalesce(sum(kg_liquido) FILTER (co_ano = 2022), 0) AS w0, coalesce(sum(kg_liquido) FILTER (co_ano = 2023), 0) AS w1
      FROM w GROUP BY ALL),
k AS (SELECT *, CASE WHEN n0 = 0 THEN 'entered' WHEN n1 = 0 THEN 'dropped'
                     WHEN v0 > 0 AND v1 > 0 AND w0 > 0 AND w1 > 0 THEN 'split' ELSE 'other' END AS kind FROM p),
m AS (SELECT *, CASE WHEN kind = 'split' THEN
        (CASE WHEN v0 = v1 THEN v0::DOUBLE ELSE (v1 - v0)::DOUBLE / ln(v1::DOUBLE / v0::DOUBLE) END) * ln(w1::DOUBLE / w0::DOUBLE) END AS vol FROM k)
SELECT movimentacao, co_pais, sum(f0) AS fob_2022, sum(f1) AS fob_2023,
       coalesce(sum(f1) FILTER (kind = 'entered'), 0) AS entered, coalesce(-sum(f0) FILTER (kind = 'dropped'), 0) AS dropped,
       coalesce(sum(vol), 0) AS volume, coalesce(sum((v1 - v0)::DOUBLE - vol), 0) AS price,
       coalesce(sum(CASE kind WHEN 'split' THEN (f1 - f0) - (v1 - v0) WHEN 'other' THEN f1 - f0 END), 0) AS other
FROM m GROUP BY 1, 2
