WITH compared AS (
    SELECT
        empleado_id,
        was.empleado_id IS NULL AS is_new,
        now.empleado_id IS NULL AS is_missing,
        list_filter(
            json_keys(to_json(was)),
            lambda name: (to_json(was) ->> name) IS DISTINCT FROM (to_json(now) ->> name)
        ) AS differing
    FROM empleados AS was
    FULL JOIN (${merge_employee_changes}) AS now USING (empleado_id)
)
SELECT
    empleado_id,
    CASE
        WHEN is_new THEN 'new'
        WHEN is_missing THEN 'missing'
        WHEN differing = [] THEN 'same'
        WHEN list_has_any(differing, [
            'nombre', 'apellidos', 'salario_actual', 'departamento_id', 'codigo_oficina', 'jefe_id'
        ]) THEN 'changed'
        ELSE 'ignored'
    END AS outcome,
    if(outcome IN ('changed', 'ignored'), array_to_string(differing, ','), NULL) AS changed_columns
FROM compared
