WITH versions AS (${scd2_employees}),
stored (table_name, day, vigente, measure) AS (
    SELECT 'dim_tiempo', generate_series, NULL::BOOLEAN, NULL::DECIMAL(18, 2)
    FROM generate_series(DATE '2018-01-01', DATE '2026-12-31', INTERVAL 1 DAY)
    UNION ALL SELECT 'dim_oficina', fecha_inicio_vigencia, vigente, NULL FROM (${scd2_offices})
    UNION ALL
    SELECT 'dim_departamento', fecha_inicio_vigencia, vigente, NULL FROM (${scd2_departments})
    UNION ALL SELECT 'dim_empleado', fecha_inicio_vigencia, vigente, salario_actual FROM versions
    UNION ALL
    SELECT table_name, fecha, vigente, measure
    FROM (${all_facts}) AS facts
    JOIN versions USING (emp_sk)
)
SELECT
    table_name,
    date_trunc('month', day)::DATE AS month_start,
    count(*) AS row_count,
    count(*) AS distinct_keys,
    sum(vigente::INTEGER)::BIGINT AS current_rows,
    sum(measure)::DECIMAL(22, 2) AS total
FROM stored
GROUP BY ALL
