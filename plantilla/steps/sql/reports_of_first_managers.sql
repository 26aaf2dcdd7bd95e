SELECT empleado_id, jefe_id
FROM empleados
WHERE empleado_id IN (${non_managers}) AND jefe_id IN (${first_managers})
