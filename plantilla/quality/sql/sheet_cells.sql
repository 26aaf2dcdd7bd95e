-- Every cell that a waiting row's target has, with its column's type. The size is a text's limit,
-- or a decimal's digits before the point.
WITH targets (table_name, kind, size, required, names) AS (
    VALUES
        ('empleados', 'text', 20, true, ['empleado_id', 'departamento_id', 'codigo_oficina']),
        ('empleados', 'text', 20, false, ['genero', 'telefono', 'jefe_id']),
        ('empleados', 'text', 50, false, ['estado_civil']),
        ('empleados', 'text', 100, true, ['nombre', 'apellidos', 'email']),
        ('empleados', 'date', NULL, true, ['fecha_nacimiento', 'fecha_contratacion']),
        ('empleados', 'bigint', NULL, true, ['puesto_id']),
        ('empleados', 'decimal', 8, true, ['salario_actual']),
        ('ausencias', 'text', 20, true, ['empleado_id']),
        ('ausencias', 'text', 100, true, ['tipo_ausencia']),
        ('ausencias', 'date', NULL, true, ['fecha_inicio', 'fecha_fin']),
        ('ausencias', 'boolean', NULL, false, ['justificada']),
        ('evaluaciones', 'text', 20, true, ['empleado_id', 'evaluador_id']),
        ('evaluaciones', 'date', NULL, true, ['fecha_evaluacion']),
        ('evaluaciones', 'decimal', 1, true, ['calificacion']),
        ('empleados_capacitaciones', 'text', 20, true, ['empleado_id', 'estado']),
        ('empleados_capacitaciones', 'bigint', NULL, true, ['capacitacion_id']),
        ('empleados_capacitaciones', 'decimal', 3, false, ['calificacion']),
        ('empleados_capacitaciones', 'date', NULL, false, ['fecha_completado'])
)
SELECT fila_id, table_name, column_name, kind, size, required, cell
FROM hojas UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (fila_id, archivo, destino)))
)
JOIN targets ON table_name = destino AND list_contains(names, column_name)
