SELECT src_file, min(line_no) AS first_line_no, count(*) AS copies FROM export_lines
GROUP BY src_file, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob
HAVING count(*) >= 2
UNION ALL
SELECT src_file, min(line_no), count(*) FROM import_lines
GROUP BY src_file, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob, vl_frete, vl_seguro
HAVING count(*) >= 2
