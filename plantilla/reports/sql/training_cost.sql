SELECT
    departamento_id,
    proveedor,
    year(fecha_inicio)::INTEGER AS anio,
    count(*) AS enrolments,
    count(DISTINCT empleado_id) AS employees,
    sum(fecha_fin - fecha_inicio + 1)::BIGINT AS training_days,
    count(*) - count(costo) AS unpriced,
    coalesce(sum(costo), 0)::DECIMAL(20, 2) AS total_cost,
    coalesce(
        sum(costo) FILTER (lower(trim(estado, ' ')) <> 'completada'), 0
    )::DECIMAL(20, 2) AS unfinished_cost
FROM empleados_capacitaciones
JOIN empleados USING (empleado_id)
JOIN capacitaciones USING (capacitacion_id)
GROUP BY ALL
