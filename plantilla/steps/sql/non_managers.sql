SELECT empleado_id FROM empleados EXCEPT (${first_managers})
