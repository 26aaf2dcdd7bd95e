WITH staff AS (
    SELECT
        pais,
        nivel_salarial,
        if(lower(trim(genero, ' ')) = 'femenino', salario_actual::DOUBLE, NULL) AS hers,
        if(lower(trim(genero, ' ')) = 'masculino', salario_actual::DOUBLE, NULL) AS his
    FROM empleados
    JOIN oficinas USING (codigo_oficina)
    JOIN puestos USING (puesto_id)
)
SELECT
    pais,
    nivel_salarial,
    count(hers) AS women,
    count(his) AS men,
    count(*) - women - men AS other_staff,
    median(hers) AS women_median,
    median(his) AS men_median,
    women_median / nullif(men_median, 0) AS median_ratio,
    avg(hers) / nullif(avg(his), 0) AS mean_ratio
FROM staff
GROUP BY pais, nivel_salarial
