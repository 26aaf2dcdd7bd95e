WITH memberships AS (
    SELECT empleado_id, unnest(chain) AS manager_id, generate_subscripts(chain, 1) - 1 AS steps
    FROM (${manager_chains})
),
away AS (SELECT empleado_id, sum(fecha_fin - fecha_inicio + 1) AS days FROM ausencias GROUP BY ALL)
SELECT
    manager_id AS empleado_id,
    count(*) FILTER (steps = 1) AS direct_reports,
    count(*) AS team_size,
    max(steps)::INTEGER AS levels,
    sum(salario_actual)::DECIMAL(20, 2) AS team_payroll,
    coalesce(sum(days), 0)::BIGINT AS team_absence_days
FROM memberships
JOIN empleados USING (empleado_id)
LEFT JOIN away USING (empleado_id)
WHERE steps > 0
GROUP BY manager_id
