SELECT empleado_id, if(cambio_id IS NULL, empleados.jefe_id, changes.jefe_id) AS jefe_id
FROM empleados
LEFT JOIN (${deciding_changes}) AS changes USING (empleado_id)
