WITH /*FACTS*/
SELECT movimentacao, co_ano, co_pais,
       sum(vl_fob) FILTER (WHERE co_mes = '01') AS m01,
       sum(vl_fob) FILTER (WHERE co_mes = '02') AS m02,
       sum(vl_fob) FILTER (WHERE co_mes = '03') AS m03,
       sum(vl_fob) FILTER (WHERE co_mes = '04') AS m04,
       sum(vl_fob) FILTER (WHERE co_mes = '05') AS m05,
       sum(vl_fob) FILTER (WHERE co_mes = '06') AS m06,
       sum(vl_fob) FILTER (WHERE co_mes = '07') AS m07,
       sum(vl_fob) FILTER (WHERE co_mes = '08') AS m08,
       sum(vl_fob) FILTER (WHERE co_mes = '09') AS m09,
       sum(vl_fob) FILTER (WHERE co_mes = '10') AS m10,
       sum(vl_fob) FILTER (WHERE co_mes = '11') AS m11,
       sum(vl_fob) FILTER (WHERE co_mes = '12') AS m12,
       sum(vl_fob) AS total
FROM facts WHERE co_pais IS NOT NULL GROUP BY movimentacao, co_ano, co_pais
