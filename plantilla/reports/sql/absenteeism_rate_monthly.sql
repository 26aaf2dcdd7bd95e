WITH departures AS (
    SELECT empleado_id, min(fecha_cambio)::DATE AS left_on
    FROM empleados_cambios
    WHERE operacion = 'D'
    GROUP BY ALL
),
employee_days AS (
    SELECT *, unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS fecha
    FROM empleados
),
lost AS (
    SELECT DISTINCT empleado_id, fecha, true AS is_lost
    FROM (${days_away})
    WHERE absence_type <> 'vacaciones'
)
SELECT
    departamento_id,
    date_trunc('month', fecha)::DATE AS month_start,
    count(*) AS scheduled_days,
    count(is_lost) AS lost_days,
    count(is_lost) / count(*) AS rate
FROM employee_days
LEFT JOIN departures USING (empleado_id)
LEFT JOIN lost USING (empleado_id, fecha)
WHERE isodow(fecha) <= 5 AND fecha >= fecha_contratacion AND coalesce(fecha < left_on, true)
GROUP BY ALL
