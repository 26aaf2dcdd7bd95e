-- Calls 1 to 3 offer every record to the versions of the second refresh, which take those that no
-- refresh has shown them. Calls 7 to 9 load all records of the versions that call 6 opened.
WITH versions AS (${versions_at_loads}),
records (table_name, call_no, empleado_id, first_known) AS (
    SELECT 'hechos_ausencias', 1, empleado_id, min(fecha_registro) OVER (
        PARTITION BY empleado_id, fecha_inicio, fecha_fin, tipo_ausencia
    )
    FROM ausencias
    UNION ALL
    SELECT 'hechos_evaluaciones', 2, empleado_id, min(fecha_registro) OVER (
        PARTITION BY empleado_id, fecha_evaluacion, calificacion
    )
    FROM evaluaciones
    UNION ALL
    SELECT 'hechos_capacitaciones', 3, empleado_id, fecha_completado
    FROM empleados_capacitaciones
    WHERE fecha_completado IS NOT NULL
),
refreshes AS (${refresh_warehouse}),
changes (table_name, call_no, added, closed) AS (
    SELECT table_name, call_no + if(sees_all, 6, 0), 1, 0
    FROM records
    JOIN versions USING (empleado_id)
    WHERE load_ts = TIMESTAMP '2024-07-01' AND (first_known < load_ts) IS NOT TRUE
        OR sees_all AND version_start = load_ts
    UNION ALL
    SELECT
        table_name,
        3 + list_position(['dim_oficina', 'dim_departamento', 'dim_empleado'], table_name),
        rows_added,
        rows_closed
    FROM refreshes
    WHERE load_ts = TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT table_name, 0, rows_total, 0 FROM refreshes WHERE load_ts = TIMESTAMP '2024-07-01'
)
SELECT
    number::INTEGER AS call_no,
    table_name,
    sum(if(changes.call_no = number, added, 0))::BIGINT AS rows_added,
    sum(if(changes.call_no = number, closed, 0))::BIGINT AS rows_closed,
    sum(added)::BIGINT AS rows_total
FROM generate_series(1, 9) AS calls (number)
JOIN changes ON changes.call_no <= number
GROUP BY number, table_name
