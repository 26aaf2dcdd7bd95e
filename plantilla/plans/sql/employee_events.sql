-- The exported employees, ranked before every change, and each change once.
SELECT DISTINCT * FROM empleados_cambios
UNION ALL BY NAME
SELECT TIMESTAMP '-infinity' AS fecha_cambio, 'I' AS operacion, * FROM empleados
