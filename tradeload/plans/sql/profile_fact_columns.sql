WITH l AS (
  SELECT src_file, 'co_ano' AS column_name, co_ano AS value FROM export_lines
  UNION ALL SELECT src_file, 'co_mes' AS column_name, co_mes AS value FROM export_lines
  UNION ALL SELECT src_file, 'co_ncm' AS column_name, co_ncm AS value FROM export_lines
  UNION ALL SELECT src_file, 'co_unid' AS column_name, co_unid AS value FROM export_lines
  UNION ALL SELECT src_file, 'co_pais' AS column_name, co_pais AS value FROM export_lines
  UNION ALL SELECT src_file, 'sg_uf_ncm' AS column_name, sg_uf_ncm AS value FROM export_lines
  UNION ALL SELECT src_file, 'co_via' AS column_name, co_via AS value FROM export_lines
  UNION ALL SELECT src_file, 'co_urf' AS column_name, co_urf AS value FROM export_lines
  UNION ALL SELECT src_file, 'qt_estat' AS column_name, qt_estat AS value FROM export_lines
  UNION ALL SELECT src_file, 'kg_liquido' AS column_name, kg_liquido AS value FROM export_lines
  UNION ALL SELECT src_file, 'vl_fob' AS column_name, vl_fob AS value FROM export_lines
  UNION ALL SELECT src_file, 'co_ano' AS column_name, co_ano AS value FROM import_lines
  UNION ALL SELECT src_file, 'co_mes' AS column_name, co_mes AS value FROM import_lines
  UNION ALL SELECT src_file, 'co_ncm' AS column_name, co_ncm AS value FROM import_lines
  UNION ALL SELECT src_file, 'co_unid' AS column_name, co_unid AS value FROM import_lines
  UNION ALL SELECT src_file, 'co_pais' AS column_name, co_pais AS value FROM import_lines
  UNION ALL SELECT src_file, 'sg_uf_ncm' AS column_name, sg_uf_ncm AS value FROM import_lines
  UNION ALL SELECT src_file, 'co_via' AS column_name, co_via AS value FROM import_lines
  UNION ALL SELECT src_file, 'co_urf' AS column_name, co_urf AS value FROM import_lines
  UNION ALL SELECT src_file, 'qt_estat' AS column_name, qt_estat AS value FROM import_lines
  UNION ALL SELECT src_file, 'kg_liquido' AS column_name, kg_liquido AS value FROM import_lines
  UNION ALL SELECT src_file, 'vl_fob' AS column_name, vl_fob AS value FROM import_lines
  UNION ALL SELECT src_file, 'vl_frete' AS column_name, vl_frete AS value FROM import_lines
  UNION ALL SELECT src_file, 'vl_seguro' AS column_name, vl_seguro AS value FROM import_lines)
SELECT src_file, column_name, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(DISTINCT value) AS distinct_values, CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS non_numeric
FROM l GROUP BY ALL
