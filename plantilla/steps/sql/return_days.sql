SELECT ausencia_id, fecha_fin + 1 AS back_on FROM ausencias
