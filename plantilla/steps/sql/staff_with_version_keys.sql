SELECT empleado_id, emp_sk
FROM (${merge_employee_changes})
LEFT JOIN (${first_load}) USING (empleado_id)
