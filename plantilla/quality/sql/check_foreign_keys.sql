WITH foreign_keys (table_name, column_name, parent) AS (
    VALUES
        ('departamentos', 'codigo_oficina', 'oficinas'),
        ('empleados', 'departamento_id', 'departamentos'),
        ('empleados', 'puesto_id', 'puestos'),
        ('empleados', 'codigo_oficina', 'oficinas'),
        ('empleados', 'jefe_id', 'empleados'),
        ('ausencias', 'empleado_id', 'empleados'),
        ('evaluaciones', 'empleado_id', 'empleados'),
        ('evaluaciones', 'evaluador_id', 'empleados'),
        ('empleados_capacitaciones', 'empleado_id', 'empleados'),
        ('empleados_capacitaciones', 'capacitacion_id', 'capacitaciones')
),
children AS (
    SELECT
        table_name,
        fila_id,
        COLUMNS([
            'codigo_oficina', 'departamento_id', 'puesto_id', 'jefe_id',
            'empleado_id', 'evaluador_id', 'capacitacion_id'
        ])::VARCHAR
    FROM (
        SELECT destino AS table_name, * FROM (${typed_sheet_rows})
        UNION ALL BY NAME SELECT 'departamentos' AS table_name, * FROM departamentos
        UNION ALL BY NAME SELECT 'empleados' AS table_name, * FROM empleados
        UNION ALL BY NAME SELECT 'ausencias' AS table_name, * FROM ausencias
        UNION ALL BY NAME SELECT 'evaluaciones' AS table_name, * FROM evaluaciones
        UNION ALL BY NAME
        SELECT 'empleados_capacitaciones' AS table_name, * FROM empleados_capacitaciones
    )
),
parent_keys (parent, missing_key) AS (
    SELECT 'oficinas', codigo_oficina FROM oficinas
    UNION ALL SELECT 'departamentos', departamento_id FROM departamentos
    UNION ALL SELECT 'puestos', puesto_id::VARCHAR FROM puestos
    UNION ALL SELECT 'empleados', empleado_id FROM empleados
    UNION ALL SELECT 'capacitaciones', capacitacion_id::VARCHAR FROM capacitaciones
)
SELECT
    table_name,
    column_name,
    missing_key,
    count(*) - count(fila_id) AS stored_rows,
    count(fila_id) AS sheet_rows
FROM children UNPIVOT (missing_key FOR column_name IN (COLUMNS(* EXCLUDE (table_name, fila_id))))
JOIN foreign_keys USING (table_name, column_name)
ANTI JOIN parent_keys USING (parent, missing_key)
GROUP BY ALL
