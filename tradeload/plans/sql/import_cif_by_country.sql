WITH /*FACTS*/, agg AS (
  SELECT co_ano, co_mes, co_pais, coalesce(sum(vl_fob), 0) AS fob, coalesce(sum(vl_frete), 0) AS frete,
         coalesce(sum(vl_seguro), 0) AS seguro
  FROM facts WHERE movimentacao = 'IMPORTACAO' GROUP BY ALL)
SELECT *, fob + frete + seguro AS cif FROM agg
