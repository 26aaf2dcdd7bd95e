SELECT
    cambio_id,
    empleado_id,
    fecha_cambio,
    was.salario_actual AS old_salary,
    salario_actual AS new_salary,
    salario_actual::DOUBLE / nullif(was.salario_actual, 0) AS ratio,
    puesto_id <> was.puesto_id AS new_position,
    (fecha_cambio::DATE - lag(fecha_cambio::DATE) OVER history)::INTEGER AS days_since_last
FROM (${employee_steps})
WHERE salario_actual <> was.salario_actual
WINDOW history AS (PARTITION BY empleado_id ORDER BY fecha_cambio, cambio_id)
