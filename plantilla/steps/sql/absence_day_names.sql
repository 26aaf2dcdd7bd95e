SELECT ausencia_id, fecha_inicio, nombre_dia
FROM ausencias
JOIN (${load_calendar}) ON fecha = fecha_inicio
