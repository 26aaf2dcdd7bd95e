SELECT
    empleado_id,
    fecha_inicio AS fecha,
    tipo_ausencia,
    (fecha_fin - fecha_inicio + 1)::INTEGER AS dias_totales,
    departamento_id,
    codigo_oficina
FROM ausencias
JOIN empleados USING (empleado_id)
GROUP BY ALL
