SELECT
    min(load_ts) AS load_ts,
    fecha_completado AS fecha,
    emp_sk,
    empleado_id,
    version_start,
    capacitacion_id,
    estado,
    calificacion
FROM empleados_capacitaciones
JOIN (${versions_at_loads}) AS versions USING (empleado_id)
WHERE fecha_completado IS NOT NULL AND (sees_all OR fecha_completado < versions.load_ts::DATE)
GROUP BY ALL
