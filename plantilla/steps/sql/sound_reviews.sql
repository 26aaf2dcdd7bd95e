SELECT * FROM evaluaciones WHERE evaluador_id <> empleado_id AND calificacion BETWEEN 1 AND 5
