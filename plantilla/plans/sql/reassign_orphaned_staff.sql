WITH RECURSIVE leavers AS (
    SELECT empleado_id, empleados.jefe_id
    FROM empleados
    JOIN empleados_cambios USING (empleado_id)
    GROUP BY ALL
    HAVING last(operacion ORDER BY fecha_cambio, cambio_id) = 'D'
),
walks AS (
    SELECT empleado_id, jefe_id AS old_jefe_id, jefe_id AS reached, []::VARCHAR[] AS passed
    FROM empleados
    ANTI JOIN leavers USING (empleado_id)
    UNION ALL
    SELECT walks.empleado_id, old_jefe_id, leavers.jefe_id, list_append(passed, reached)
    FROM walks
    JOIN leavers ON leavers.empleado_id = reached
    WHERE NOT list_contains(passed, reached)
)
SELECT
    empleado_id,
    old_jefe_id,
    if(len(passed) > 0 AND (reached = empleado_id OR reached IN passed), NULL, reached) AS jefe_id,
    jefe_id IS DISTINCT FROM old_jefe_id AS updated
FROM walks
QUALIFY row_number() OVER (PARTITION BY empleado_id ORDER BY len(passed) DESC) = 1
