SELECT empleado_id, len(regexp_extract_all(apellidos, '[^ ]+'))::INTEGER AS surname_words
FROM empleados
