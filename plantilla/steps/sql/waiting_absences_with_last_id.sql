SELECT fila_id, (SELECT max(ausencia_id) FROM ausencias) AS last_stored_id
FROM hojas
WHERE destino = 'ausencias'
