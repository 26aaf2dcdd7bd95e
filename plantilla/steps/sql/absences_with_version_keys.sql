SELECT ausencia_id, emp_sk, departamento_id, codigo_oficina
FROM ausencias
JOIN (${first_load}) USING (empleado_id)
