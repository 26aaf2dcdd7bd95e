SELECT ausencia_id, fecha_inicio, nombre_mes
FROM ausencias
JOIN (${load_calendar}) ON fecha = fecha_inicio
