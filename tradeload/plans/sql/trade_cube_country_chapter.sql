WITH /*FACTS*/, e AS (SELECT co_ano, co_pais, substr(co_ncm, 1, 2) AS co_sh2, vl_fob FROM facts WHERE movimentacao = 'EXPORTACAO')
SELECT 'country_chapter' AS level, co_ano, co_pais, co_sh2, count(*) AS lines, sum(vl_fob) AS fob FROM e GROUP BY co_ano, co_pais, co_sh2
UNION ALL SELECT 'country', co_ano, co_pais, NULL, count(*), sum(vl_fob) FROM e GROUP BY co_ano, co_pais
UNION ALL SELECT 'chapter', co_ano, NULL, co_sh2, count(*), sum(vl_fob) FROM e GROUP BY co_ano, co_sh2
UNION ALL SELECT 'year', co_ano, NULL, NULL, count(*), sum(vl_fob) FROM e GROUP BY co_ano
