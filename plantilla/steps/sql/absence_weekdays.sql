SELECT ausencia_id, fecha_inicio, dia_semana
FROM ausencias
JOIN (${load_calendar}) ON fecha = fecha_inicio
