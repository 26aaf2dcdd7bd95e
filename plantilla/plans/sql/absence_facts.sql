-- Equal absences enter in the first load that offers any of them to a version.
SELECT
    load_ts,
    fecha_inicio AS fecha,
    emp_sk,
    empleado_id,
    version_start,
    departamento_id,
    codigo_oficina,
    tipo_ausencia,
    (fecha_fin - fecha_inicio + 1)::INTEGER AS dias_totales,
    justificada
FROM ausencias
JOIN (${versions_at_loads}) AS versions USING (empleado_id)
WHERE sees_all OR fecha_registro < load_ts
QUALIFY load_ts = min(load_ts) OVER (PARTITION BY emp_sk, tipo_ausencia, fecha_inicio, fecha_fin)
