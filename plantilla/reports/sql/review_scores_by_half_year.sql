SELECT
    departamento_id,
    year(fecha_evaluacion)::INTEGER AS anio,
    if(month(fecha_evaluacion) <= 6, 1, 2) AS semestre,
    count(*) AS reviews,
    count(DISTINCT empleado_id) AS employees,
    avg(calificacion) AS mean_score,
    median(calificacion::DOUBLE) AS median_score,
    stddev_samp(calificacion) AS score_stddev
FROM evaluaciones
JOIN empleados USING (empleado_id)
GROUP BY ALL
