SELECT DISTINCT ON (empleado_id) * FROM empleados_cambios ORDER BY fecha_cambio DESC, cambio_id DESC
