SELECT *, (fecha_fin - fecha_inicio + 1)::INTEGER AS dias_totales FROM ausencias
