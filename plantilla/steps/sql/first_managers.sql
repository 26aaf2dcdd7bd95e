SELECT empleado_id FROM empleados QUALIFY row_number() OVER (ORDER BY empleado_id) <= 8
