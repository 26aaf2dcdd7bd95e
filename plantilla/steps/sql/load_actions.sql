SELECT
    empleado_id,
    CASE
        WHEN was.empleado_id IS NULL THEN 'open'
        WHEN was.nombre = now.nombre
            AND was.apellidos = now.apellidos
            AND was.salario_actual = now.salario_actual
            AND was.departamento_id = now.departamento_id
            AND was.codigo_oficina = now.codigo_oficina
            AND was.jefe_id IS NOT DISTINCT FROM now.jefe_id
            THEN 'keep'
        ELSE 'replace'
    END AS action
FROM (${merge_employee_changes}) AS now
LEFT JOIN empleados AS was USING (empleado_id)
