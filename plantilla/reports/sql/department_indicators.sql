WITH facts AS (
    SELECT 'absence' AS kind, emp_sk, fecha, dias_totales AS measure
    FROM (${natural_absence_facts})
    UNION ALL
    SELECT 'review', emp_sk, fecha, calificacion
    FROM (${review_facts})
    QUALIFY load_ts = min(load_ts) OVER (PARTITION BY empleado_id, fecha, calificacion)
    UNION ALL
    SELECT 'course', emp_sk, fecha, calificacion
    FROM (${training_facts})
    QUALIFY load_ts = min(load_ts) OVER (PARTITION BY empleado_id, capacitacion_id)
)
SELECT
    departamento_id,
    year(fecha)::INTEGER AS anio,
    quarter(fecha)::INTEGER AS trimestre,
    count(DISTINCT empleado_id) AS employees,
    count(*) FILTER (kind = 'absence') AS absences,
    coalesce(sum(measure) FILTER (kind = 'absence'), 0)::BIGINT AS absence_days,
    count(*) FILTER (kind = 'review') AS reviews,
    avg(measure) FILTER (kind = 'review') AS mean_review_score,
    count(*) FILTER (kind = 'course') AS completions,
    avg(measure) FILTER (kind = 'course') AS mean_course_score,
    departments.nombre AS department_name
FROM facts
JOIN (${scd2_employees}) AS versions USING (emp_sk)
LEFT JOIN (FROM (${scd2_departments}) WHERE vigente) AS departments USING (departamento_id)
GROUP BY ALL
