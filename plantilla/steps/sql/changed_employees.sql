SELECT * EXCLUDE (last_cambio_id)
FROM (${merge_employee_changes})
WHERE empleado_id IN (SELECT empleado_id FROM (${load_actions}) WHERE action <> 'keep')
