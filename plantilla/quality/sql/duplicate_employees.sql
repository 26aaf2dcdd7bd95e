WITH RECURSIVE folded AS (
    SELECT
        empleado_id,
        fecha_nacimiento,
        nullif(lower(trim(COLUMNS(['email', 'nombre', 'apellidos', 'telefono']), ' ')), '')
    FROM empleados
),
links (empleado_id, other_id) AS (
    SELECT a.empleado_id, b.empleado_id FROM folded AS a JOIN folded AS b USING (email)
    UNION
    SELECT a.empleado_id, b.empleado_id
    FROM folded AS a JOIN folded AS b USING (fecha_nacimiento, nombre, apellidos)
    UNION
    SELECT a.empleado_id, b.empleado_id
    FROM folded AS a JOIN folded AS b USING (fecha_nacimiento, telefono)
),
reachable AS (
    FROM links
    UNION
    SELECT reachable.empleado_id, links.other_id
    FROM reachable JOIN links ON links.empleado_id = reachable.other_id
)
SELECT empleado_id, min(other_id) AS person_id, count(*) AS records
FROM reachable
GROUP BY empleado_id
HAVING count(*) > 1
