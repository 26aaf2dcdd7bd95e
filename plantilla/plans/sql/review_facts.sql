WITH versions AS (${versions_at_loads})
SELECT
    employee.load_ts,
    fecha_evaluacion AS fecha,
    employee.emp_sk,
    employee.empleado_id,
    employee.version_start,
    reviewer.emp_sk AS evaluador_emp_sk,
    reviewer.empleado_id AS evaluador_id,
    reviewer.version_start AS reviewer_version_start,
    calificacion
FROM evaluaciones AS review
JOIN versions AS employee ON employee.empleado_id = review.empleado_id
LEFT JOIN versions AS reviewer
    ON reviewer.empleado_id = review.evaluador_id AND reviewer.load_ts = employee.load_ts
WHERE employee.sees_all OR fecha_registro < employee.load_ts
QUALIFY employee.load_ts = min(employee.load_ts) OVER (
    PARTITION BY employee.emp_sk, fecha_evaluacion, calificacion
)
