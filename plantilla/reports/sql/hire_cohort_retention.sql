WITH followed AS (
    SELECT
        year(fecha_contratacion)::INTEGER AS hire_year,
        unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month_start,
        left_in
    FROM empleados
    LEFT JOIN (
        SELECT empleado_id, date_trunc('month', min(fecha_cambio)) AS left_in
        FROM empleados_cambios
        WHERE operacion = 'D'
        GROUP BY ALL
    ) USING (empleado_id)
)
SELECT
    hire_year,
    month_start,
    count(*) AS cohort_size,
    count(*) FILTER (left_in = month_start) AS leavers,
    count(*) FILTER (left_in IS NULL OR left_in > month_start) AS retained,
    retained / cohort_size AS retention
FROM followed
GROUP BY hire_year, month_start
