WITH flows AS (
    SELECT
        was.departamento_id AS from_department,
        departamento_id AS to_department,
        count(*) AS transfers,
        count(DISTINCT empleado_id) AS employees
    FROM (${employee_steps})
    WHERE departamento_id <> was.departamento_id
    GROUP BY ALL
)
SELECT forth.*, forth.transfers - coalesce(back.transfers, 0) AS net_flow
FROM flows AS forth
LEFT JOIN flows AS back
    ON back.from_department = forth.to_department AND back.to_department = forth.from_department
