WITH /*FACTS*/
SELECT movimentacao, co_ano, sg_uf_ncm, count(DISTINCT co_ncm) AS products, count(DISTINCT co_pais) AS partners,
       count(*) AS lines, sum(vl_fob) AS fob
FROM facts GROUP BY ALL
