SELECT fila_id, comentarios, TIMESTAMP '2025-01-01' AS fecha_registro
FROM hojas
WHERE destino = 'evaluaciones'
