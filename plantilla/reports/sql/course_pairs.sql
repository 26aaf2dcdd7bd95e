WITH sized AS (
    SELECT empleado_id, capacitacion_id, count(*) OVER (PARTITION BY capacitacion_id) AS takers
    FROM empleados_capacitaciones
)
SELECT
    a.capacitacion_id AS course_a,
    b.capacitacion_id AS course_b,
    count(*) AS shared,
    count(*) / a.takers AS share_of_a,
    count(*) / b.takers AS share_of_b,
    count(*) * (SELECT count(DISTINCT empleado_id) FROM sized) / (a.takers * b.takers) AS lift
FROM sized AS a
JOIN sized AS b ON a.empleado_id = b.empleado_id AND a.capacitacion_id < b.capacitacion_id
GROUP BY course_a, course_b, a.takers, b.takers
HAVING count(*) >= 5
