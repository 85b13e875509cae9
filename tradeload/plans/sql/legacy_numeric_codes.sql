WITH l AS (
  SELECT src_file, line_no, co_mes, co_ncm, co_unid, co_pais, co_via, co_urf FROM export_lines
  UNION ALL SELECT src_file, line_no, co_mes, co_ncm, co_unid, co_pais, co_via, co_urf FROM import_lines)
SELECT src_file, line_no,
  CASE WHEN regexp_full_match(co_mes, '[0-9]+') THEN coalesce(nullif(ltrim(co_mes, '0'), ''), '0') ELSE co_mes END AS co_mes,
  CASE WHEN regexp_full_match(co_ncm, '[0-9]+') THEN coalesce(nullif(ltrim(co_ncm, '0'), ''), '0') ELSE co_ncm END AS co_ncm,
  CASE WHEN regexp_full_match(co_unid, '[0-9]+') THEN coalesce(nullif(ltrim(co_unid, '0'), ''), '0') ELSE co_unid END AS co_unid,
  CASE WHEN regexp_full_match(co_pais, '[0-9]+') THEN coalesce(nullif(ltrim(co_pais, '0'), ''), '0') ELSE co_pais END AS co_pais,
  CASE WHEN regexp_full_match(co_via, '[0-9]+') THEN coalesce(nullif(ltrim(co_via, '0'), ''), '0') ELSE co_via END AS co_via,
  CASE WHEN regexp_full_match(co_urf, '[0-9]+') THEN coalesce(nullif(ltrim(co_urf, '0'), ''), '0') ELSE co_urf END AS co_urf
FROM l
