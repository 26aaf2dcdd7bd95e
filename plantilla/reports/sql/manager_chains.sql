-- Each employee's chain of managers, themselves first, and the id at which it stops.
WITH RECURSIVE walks AS (
    SELECT empleado_id, [empleado_id] AS chain, jefe_id AS stopped_at FROM empleados
    UNION ALL
    SELECT walks.empleado_id, list_append(chain, stopped_at), manager.jefe_id
    FROM walks
    JOIN empleados AS manager ON manager.empleado_id = stopped_at
    WHERE NOT list_contains(chain, stopped_at)
)
SELECT *, coalesce(list_contains(chain, stopped_at), false) AS loops
FROM walks
QUALIFY row_number() OVER (PARTITION BY empleado_id ORDER BY len(chain) DESC) = 1
