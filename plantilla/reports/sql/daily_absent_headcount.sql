WITH office_days AS (
    SELECT
        codigo_oficina,
        unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS fecha
    FROM oficinas
),
away AS (SELECT DISTINCT empleado_id, fecha, true AS is_away FROM (${days_away}))
SELECT
    office_days.codigo_oficina,
    fecha,
    count(empleado_id) AS staff,
    count(is_away) AS absent_staff
FROM office_days
LEFT JOIN empleados
    ON empleados.codigo_oficina = office_days.codigo_oficina AND fecha_contratacion <= fecha
LEFT JOIN away USING (empleado_id, fecha)
GROUP BY ALL
