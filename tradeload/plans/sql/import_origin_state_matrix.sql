WITH /*FACTS*/
SELECT co_ano, co_pais, sg_uf_ncm, count(*) AS lines, sum(vl_fob) AS fob,
       sum(coalesce(vl_fob, 0) + coalesce(vl_frete, 0) + coalesce(vl_seguro, 0)) AS cif
FROM facts WHERE movimentacao = 'IMPORTACAO' GROUP BY ALL
