SELECT
    staff.empleado_id,
    jefe_id,
    departamento_id,
    max(fecha_evaluacion) AS last_review,
    (DATE '2025-01-01' - coalesce(last_review, fecha_contratacion))::INTEGER AS days_waiting
FROM (${merge_employee_changes}) AS staff
LEFT JOIN evaluaciones AS review
    ON review.empleado_id = staff.empleado_id
    AND evaluador_id <> review.empleado_id
    AND fecha_evaluacion < DATE '2025-01-01'
GROUP BY staff.empleado_id, jefe_id, departamento_id, fecha_contratacion
HAVING count(*) FILTER (year(fecha_evaluacion) = 2024) = 0
