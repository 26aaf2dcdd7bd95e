WITH episodes AS (
    SELECT DISTINCT departamento_id, empleado_id, fecha_inicio, fecha_fin
    FROM ausencias
    JOIN empleados USING (empleado_id)
    WHERE lower(trim(tipo_ausencia, ' ')) <> 'vacaciones' AND fecha_fin >= fecha_inicio
),
yearly AS (
    SELECT
        departamento_id,
        year(fecha_inicio)::INTEGER AS anio,
        empleado_id,
        count(*) AS episodes,
        sum(fecha_fin - fecha_inicio + 1)::BIGINT AS total_days
    FROM episodes
    GROUP BY ALL
)
SELECT
    *,
    episodes * episodes * total_days AS score,
    rank() OVER (PARTITION BY departamento_id, anio ORDER BY score DESC)::INTEGER AS place
FROM yearly
QUALIFY place <= 10
