SELECT
    'hojas' AS table_name,
    fila_id AS row_id,
    empleado_id,
    CASE
        WHEN destino = 'ausencias' AND fecha_fin < fecha_inicio THEN 'absence_dates'
        WHEN destino = 'evaluaciones' AND calificacion NOT BETWEEN 1 AND 5 THEN 'review_score'
        WHEN destino = 'empleados_capacitaciones' AND calificacion NOT BETWEEN 0 AND 100
            THEN 'course_score'
    END AS rule_name
FROM (${typed_sheet_rows})
WHERE rule_name IS NOT NULL
UNION ALL
SELECT 'puestos', puesto_id, NULL, 'salary_band'
FROM puestos WHERE salario_maximo < salario_minimo
UNION ALL
SELECT 'capacitaciones', capacitacion_id, NULL, 'course_dates'
FROM capacitaciones WHERE fecha_fin < fecha_inicio
UNION ALL
SELECT 'ausencias', ausencia_id, empleado_id, 'absence_dates'
FROM ausencias WHERE fecha_fin < fecha_inicio
UNION ALL
SELECT 'evaluaciones', evaluacion_id, empleado_id, 'review_score'
FROM evaluaciones WHERE calificacion NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'empleados_capacitaciones', capacitacion_id, empleado_id, 'course_score'
FROM empleados_capacitaciones WHERE calificacion NOT BETWEEN 0 AND 100
