WITH yearly AS (
    SELECT
        departamento_id,
        year(fecha_evaluacion)::INTEGER AS anio,
        empleado_id,
        count(*) AS reviews,
        sum(calificacion * 100)::BIGINT / count(*) AS mean_hundredths
    FROM evaluaciones
    JOIN empleados USING (empleado_id)
    WHERE evaluador_id <> empleado_id
    GROUP BY ALL
)
SELECT
    departamento_id,
    anio,
    row_number() OVER (
        PARTITION BY departamento_id, anio ORDER BY mean_hundredths DESC, reviews DESC, empleado_id
    )::INTEGER AS place,
    empleado_id,
    reviews,
    mean_hundredths / 100 AS mean_score
FROM yearly
QUALIFY place <= 5
