WITH ranges AS (
    SELECT min(fecha_inicio) AS first_day, max(fecha_inicio) AS last_day FROM ausencias
    UNION ALL
    SELECT DATE '2018-01-01', DATE '2026-12-31'
),
days AS (
    SELECT DISTINCT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS fecha
    FROM ranges
)
SELECT
    fecha,
    day(fecha)::INTEGER AS dia,
    month(fecha)::INTEGER AS mes,
    year(fecha)::INTEGER AS anio,
    rpad(monthname(fecha), 9, ' ') AS nombre_mes,
    quarter(fecha)::INTEGER AS trimestre,
    isodow(fecha)::INTEGER AS dia_semana,
    rpad(dayname(fecha), 9, ' ') AS nombre_dia,
    isodow(fecha) >= 6 AS es_fin_de_semana
FROM days
