SELECT evaluacion_id, emp_sk AS evaluador_emp_sk
FROM evaluaciones
LEFT JOIN (${first_load}) AS versions ON versions.empleado_id = evaluador_id
