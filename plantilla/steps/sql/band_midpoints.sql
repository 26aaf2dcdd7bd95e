SELECT empleado_id, round((salario_minimo + salario_maximo) * 0.5, 2)::DECIMAL(10, 2) AS midpoint
FROM empleados
LEFT JOIN puestos USING (puesto_id)
