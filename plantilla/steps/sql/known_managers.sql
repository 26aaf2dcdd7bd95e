SELECT staff.empleado_id, manager.empleado_id AS jefe_id
FROM empleados AS staff
LEFT JOIN empleados AS manager ON manager.empleado_id = staff.jefe_id
