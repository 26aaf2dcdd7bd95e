SELECT real_id, printf('EMP%09d', row_number() OVER (ORDER BY real_id)) AS empleado_id
FROM (SELECT empleado_id AS real_id FROM empleados)
