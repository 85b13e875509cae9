SELECT ultima_atualizacao FROM load_markers ORDER BY ultima_carga, ultima_atualizacao LIMIT 1
