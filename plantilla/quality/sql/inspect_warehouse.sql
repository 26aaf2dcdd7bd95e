-- For tables that have rows.
WITH documents (table_name, document) AS (
    SELECT 'dim_oficina', to_json(t) FROM (${scd2_offices}) AS t
    UNION ALL SELECT 'dim_departamento', to_json(t) FROM (${scd2_departments}) AS t
    UNION ALL SELECT 'dim_empleado', to_json(t) FROM (${scd2_employees}) AS t
    UNION ALL SELECT 'oficinas', to_json(t) FROM oficinas AS t
    UNION ALL SELECT 'departamentos', to_json(t) FROM departamentos AS t
    UNION ALL SELECT 'ausencias', to_json(t) FROM ausencias AS t
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(document ->> column_name) AS null_count,
    count(DISTINCT document ->> column_name) AS distinct_count
FROM (SELECT *, unnest(json_keys(document)) AS column_name FROM documents)
GROUP BY ALL
