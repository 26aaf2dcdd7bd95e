SELECT empleado_id, years::INTEGER AS years, (hired + to_years(years))::DATE AS anniversary
FROM (
    SELECT
        empleado_id,
        fecha_contratacion AS hired,
        unnest(generate_series(1, 2024 - year(fecha_contratacion))) AS years
    FROM empleados
)
