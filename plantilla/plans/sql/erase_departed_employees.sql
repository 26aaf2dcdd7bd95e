WITH versions AS (${scd2_employees}),
last_events AS (
    FROM (${employee_events})
    WHERE fecha_cambio < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY empleado_id ORDER BY fecha_cambio DESC, cambio_id DESC
    ) = 1
),
erased AS (
    FROM versions WHERE empleado_id IN (SELECT empleado_id FROM last_events WHERE operacion = 'D')
),
stored (table_name, emp_sk, names_leaver) AS (
    SELECT 'dim_empleado', emp_sk, jefe_id IN (SELECT empleado_id FROM erased) FROM versions
    UNION ALL
    SELECT table_name, emp_sk, evaluador_emp_sk IN (SELECT emp_sk FROM erased) FROM (${all_facts})
)
SELECT
    table_name,
    departamento_id,
    count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (NOT deleted) AS rows_left,
    count(*) FILTER (names_leaver AND NOT deleted) AS rows_cleared
FROM (SELECT *, emp_sk IN (SELECT emp_sk FROM erased) AS deleted FROM stored) AS marked
JOIN versions USING (emp_sk)
GROUP BY ALL
