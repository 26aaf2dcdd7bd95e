WITH stored (table_name, added_at, closed_at) AS (
    SELECT 'dim_tiempo', TIMESTAMP '2024-01-01', NULL::TIMESTAMP
    FROM generate_series(DATE '2018-01-01', DATE '2026-12-31', INTERVAL 1 DAY)
    UNION ALL
    SELECT 'dim_oficina', fecha_inicio_vigencia, fecha_fin_vigencia FROM (${scd2_offices})
    UNION ALL
    SELECT 'dim_departamento', fecha_inicio_vigencia, fecha_fin_vigencia FROM (${scd2_departments})
    UNION ALL
    SELECT 'dim_empleado', fecha_inicio_vigencia, fecha_fin_vigencia FROM (${scd2_employees})
    UNION ALL
    SELECT 'hechos_ausencias', load_ts, NULL FROM (${absence_facts})
    UNION ALL
    SELECT 'hechos_evaluaciones', load_ts, NULL FROM (${review_facts})
    UNION ALL
    SELECT 'hechos_capacitaciones', load_ts, NULL FROM (${training_facts})
),
refreshes AS (
    SELECT
        load_ts,
        unnest([
            'dim_tiempo', 'dim_oficina', 'dim_departamento', 'dim_empleado',
            'hechos_ausencias', 'hechos_evaluaciones', 'hechos_capacitaciones'
        ]) AS table_name
    FROM (${load_times})
)
SELECT
    load_ts,
    table_name,
    count(*) FILTER (added_at = load_ts) AS rows_added,
    count(*) FILTER (closed_at = load_ts) AS rows_closed,
    count(*) FILTER (added_at <= load_ts) AS rows_total
FROM refreshes
LEFT JOIN stored USING (table_name)
GROUP BY ALL
