SELECT empleado_id, departamento_id, away.*, rated.*, trained.*
FROM
    empleados AS staff,
    LATERAL (
        SELECT
            count(*) AS absences,
            coalesce(sum(fecha_fin - fecha_inicio + 1), 0)::BIGINT AS absence_days,
            count(*) FILTER (NOT justificada) AS unjustified
        FROM ausencias
        WHERE empleado_id = staff.empleado_id
    ) AS away,
    LATERAL (
        SELECT
            count(*) AS reviews,
            avg(calificacion) AS mean_score,
            last(calificacion ORDER BY fecha_evaluacion, evaluacion_id) AS last_score
        FROM evaluaciones
        WHERE empleado_id = staff.empleado_id
    ) AS rated,
    LATERAL (
        SELECT
            count(*) AS enrolments,
            count(fecha_completado) AS completions,
            coalesce(sum(costo), 0)::DECIMAL(20, 2) AS training_cost
        FROM empleados_capacitaciones
        LEFT JOIN capacitaciones USING (capacitacion_id)
        WHERE empleado_id = staff.empleado_id
    ) AS trained
