SELECT 'dim_empleado' AS table_name, count(*) AS rows_stored FROM (${first_load})
UNION ALL
SELECT unnest([
    'dim_tiempo', 'dim_oficina', 'dim_departamento',
    'hechos_ausencias', 'hechos_evaluaciones', 'hechos_capacitaciones'
]), 0
