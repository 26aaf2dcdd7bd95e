WITH pooled (table_name, empleado_id, capacitacion_id, fila_id) AS (
    SELECT destino, empleado_id, if(destino = 'empleados', NULL, capacitacion_id), fila_id
    FROM (${typed_sheet_rows})
    WHERE destino IN ('empleados', 'empleados_capacitaciones')
    UNION ALL
    SELECT 'empleados', empleado_id, NULL, NULL FROM empleados
    UNION ALL
    SELECT 'empleados_capacitaciones', empleado_id, capacitacion_id, NULL
    FROM empleados_capacitaciones
)
SELECT
    table_name,
    empleado_id,
    capacitacion_id,
    if(
        empleado_id IS NULL OR table_name <> 'empleados' AND capacitacion_id IS NULL,
        'null',
        'repeated'
    ) AS problem,
    count(*) - count(fila_id) AS stored_rows,
    count(fila_id) AS sheet_rows,
    min(fila_id) AS first_fila_id
FROM pooled
GROUP BY table_name, empleado_id, capacitacion_id
HAVING count(*) > 1 OR problem = 'null'
