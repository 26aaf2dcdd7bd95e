-- The absences that start in each department and month of 2023 and 2024.
WITH grid AS (
    SELECT DISTINCT
        departamento_id,
        unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM empleados
),
dated AS (
    SELECT *, date_trunc('month', fecha_inicio)::DATE AS month_start
    FROM ausencias
    JOIN empleados USING (empleado_id)
)
SELECT
    departamento_id,
    month_start,
    count(ausencia_id) AS absences,
    coalesce(sum(fecha_fin - fecha_inicio + 1), 0)::BIGINT AS total_days
FROM grid
LEFT JOIN dated USING (departamento_id, month_start)
GROUP BY ALL
