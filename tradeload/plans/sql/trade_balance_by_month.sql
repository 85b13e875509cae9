WITH /*FACTS*/, b AS (
  SELECT co_ano, co_mes, coalesce(sum(vl_fob) FILTER (WHERE movimentacao = 'EXPORTACAO'), 0) AS export_fob,
         coalesce(sum(vl_fob) FILTER (WHERE movimentacao = 'IMPORTACAO'), 0) AS import_fob
  FROM facts GROUP BY co_ano, co_mes)
SELECT *, export_fob - import_fob AS balance FROM b
