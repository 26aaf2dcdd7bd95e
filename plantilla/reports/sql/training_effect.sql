WITH scores AS (${daily_scores})
SELECT
    capacitacion_id,
    count(*) AS pairs,
    avg(earlier.calificacion) AS mean_before,
    avg(later.calificacion) AS mean_after,
    count(*) FILTER (later.calificacion > earlier.calificacion) AS improved,
    count(*) FILTER (later.calificacion < earlier.calificacion) AS worsened
FROM empleados_capacitaciones AS enrolment
ASOF JOIN scores AS earlier
    ON earlier.empleado_id = enrolment.empleado_id AND fecha_completado > earlier.fecha_evaluacion
ASOF JOIN scores AS later
    ON later.empleado_id = enrolment.empleado_id AND fecha_completado < later.fecha_evaluacion
GROUP BY ALL
