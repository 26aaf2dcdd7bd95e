SELECT ausencia_id, fecha_inicio, dia, mes, anio, trimestre
FROM ausencias
JOIN (${load_calendar}) ON fecha = fecha_inicio
