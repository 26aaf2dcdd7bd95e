-- The score that counts for each employee and review day.
SELECT empleado_id, fecha_evaluacion, arg_max(calificacion, evaluacion_id) AS calificacion
FROM evaluaciones
GROUP BY ALL
