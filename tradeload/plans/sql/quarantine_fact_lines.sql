WITH l AS (
  SELECT src_file, line_no, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         CAST(NULL AS VARCHAR) AS vl_frete, CAST(NULL AS VARCHAR) AS vl_seguro, false AS imp FROM export_lines
  UNION ALL
  SELECT src_file, line_no, co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, qt_estat, kg_liquido, vl_fob,
         vl_frete, vl_seguro, true FROM import_lines),
c AS (
  SELECT src_file, line_no,
    CASE
      WHEN co_ano IS NULL OR co_ano IS DISTINCT FROM regexp_extract(src_file, '_([0-9]{4})\.csv$', 1) THEN 'co_ano'
      WHEN length(co_mes) > 2 THEN 'co_mes'
      WHEN length(co_ncm) > 8 THEN 'co_ncm'
      WHEN length(co_unid) > 2 THEN 'co_unid'
      WHEN length(co_pais) > 3 THEN 'co_pais'
      WHEN length(sg_uf_ncm) > 2 THEN 'sg_uf_ncm'
      WHEN length(co_via) > 2 THEN 'co_via'
      WHEN length(co_urf) > 7 THEN 'co_urf'
      WHEN qt_estat IS NOT NULL AND NOT (regexp_full_match(qt_estat, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(qt_estat AS DECIMAL(18,4)) IS NOT NULL) THEN 'qt_estat'
      WHEN kg_liquido IS NOT NULL AND NOT (regexp_full_match(kg_liquido, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(kg_liquido AS DECIMAL(18,4)) IS NOT NULL) THEN 'kg_liquido'
      WHEN vl_fob IS NOT NULL AND NOT (regexp_full_match(vl_fob, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(vl_fob AS DECIMAL(18,4)) IS NOT NULL) THEN 'vl_fob'
      WHEN imp AND vl_frete IS NOT NULL AND NOT (regexp_full_match(vl_frete, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(vl_frete AS DECIMAL(18,4)) IS NOT NULL) THEN 'vl_frete'
      WHEN imp AND vl_seguro IS NOT NULL AND NOT (regexp_full_match(vl_seguro, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(vl_seguro AS DECIMAL(18,4)) IS NOT NULL) THEN 'vl_seguro'
    END AS bad_column
  FROM l)
SELECT * FROM c WHERE bad_column IS NOT NULL
