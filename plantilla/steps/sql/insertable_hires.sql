SELECT DISTINCT ON (empleado_id) * EXCLUDE (cambio_id, fecha_cambio, operacion)
FROM empleados_cambios
ANTI JOIN empleados USING (empleado_id)
WHERE operacion = 'I'
ORDER BY fecha_cambio, cambio_id
