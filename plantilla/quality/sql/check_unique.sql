SELECT
    email,
    min(empleado_id) FILTER (fila_id IS NULL) AS holder_id,
    count(fila_id) AS sheet_rows,
    count(DISTINCT empleado_id) AS distinct_ids,
    min(fila_id) AS first_fila_id
FROM (
    SELECT email, empleado_id, fila_id FROM hojas WHERE destino = 'empleados'
    UNION ALL
    SELECT email, empleado_id, NULL FROM empleados
)
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
