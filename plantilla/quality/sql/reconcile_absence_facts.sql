WITH in_source AS (
    SELECT
        empleado_id,
        count(*) AS source_rows,
        sum(fecha_fin - fecha_inicio + 1)::BIGINT AS source_days
    FROM ausencias
    GROUP BY ALL
)
SELECT
    empleado_id,
    source_rows,
    source_days,
    count(emp_sk) AS fact_rows,
    coalesce(sum(dias_totales), 0)::BIGINT AS fact_days,
    count(DISTINCT emp_sk) AS versions_used,
    CASE
        WHEN fact_rows = 0 THEN 'missing'
        WHEN fact_rows < source_rows THEN 'short'
        WHEN fact_rows = source_rows THEN 'equal'
        ELSE 'inflated'
    END AS verdict
FROM in_source
LEFT JOIN (${absence_facts}) AS facts USING (empleado_id)
GROUP BY empleado_id, source_rows, source_days
