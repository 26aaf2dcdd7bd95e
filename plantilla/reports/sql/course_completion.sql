SELECT
    capacitacion_id,
    nombre,
    count(empleado_id) AS enrolments,
    count(*) FILTER (lower(trim(estado, ' ')) = 'completada') AS completed,
    count(fecha_completado) AS dated,
    completed / nullif(enrolments, 0) AS completion_rate,
    avg(calificacion) AS mean_score,
    median(fecha_completado - fecha_inicio) AS median_days
FROM capacitaciones
LEFT JOIN empleados_capacitaciones USING (capacitacion_id)
GROUP BY capacitacion_id, nombre
