SELECT empleado_id, rule_name, count(*) AS records
FROM (
    SELECT empleado_id, 'self_review' AS rule_name
    FROM evaluaciones WHERE evaluador_id = empleado_id
    UNION ALL
    SELECT empleado_id, 'review_before_hire'
    FROM evaluaciones JOIN empleados USING (empleado_id)
    WHERE fecha_evaluacion < fecha_contratacion
    UNION ALL
    SELECT empleado_id, 'absence_before_hire'
    FROM ausencias JOIN empleados USING (empleado_id)
    WHERE fecha_inicio < fecha_contratacion
    UNION ALL
    SELECT empleado_id, 'completed_before_course'
    FROM empleados_capacitaciones JOIN capacitaciones USING (capacitacion_id)
    WHERE fecha_completado < fecha_inicio
    UNION ALL
    SELECT empleado_id, 'completed_without_date'
    FROM empleados_capacitaciones
    WHERE fecha_completado IS NULL AND lower(trim(estado, ' ')) = 'completada'
)
GROUP BY ALL
