SELECT
    table_name,
    empleado_id,
    count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (NOT kept) AS rows_removed,
    count(*) FILTER (kept AND vigente) AS kept_on_current
FROM (
    SELECT
        *,
        fecha_inicio_vigencia = min(fecha_inicio_vigencia) OVER (
            PARTITION BY table_name, empleado_id, fecha, record
        ) AS kept
    FROM (${all_facts}) AS facts
    JOIN (${scd2_employees}) AS versions USING (emp_sk, empleado_id)
)
GROUP BY ALL
