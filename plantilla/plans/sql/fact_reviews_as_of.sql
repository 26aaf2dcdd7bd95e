WITH versions AS (
    SELECT
        *,
        if(
            fecha_inicio_vigencia = min(fecha_inicio_vigencia) OVER (PARTITION BY empleado_id),
            TIMESTAMP '0001-01-01',
            fecha_inicio_vigencia
        ) AS covers_from
    FROM (${scd2_employees})
)
SELECT
    evaluacion_id,
    review.empleado_id,
    fecha_evaluacion,
    employee.fecha_inicio_vigencia AS version_start,
    employee.departamento_id,
    employee.salario_actual,
    reviewer.fecha_inicio_vigencia AS reviewer_version_start,
    coalesce(employee.jefe_id = evaluador_id, false) AS by_manager
FROM evaluaciones AS review
ASOF LEFT JOIN versions AS employee
    ON employee.empleado_id = review.empleado_id AND fecha_evaluacion >= employee.covers_from
ASOF LEFT JOIN versions AS reviewer
    ON reviewer.empleado_id = evaluador_id AND fecha_evaluacion >= reviewer.covers_from
