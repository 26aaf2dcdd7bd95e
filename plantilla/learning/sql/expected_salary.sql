WITH centred AS (
    SELECT
        *,
        DATE '2024-01-01' - fecha_contratacion AS tenure,
        tenure - avg(tenure) OVER (PARTITION BY puesto_id) AS x,
        avg(ln(salario_actual)) OVER (PARTITION BY puesto_id) AS level,
        ln(salario_actual) - level AS y
    FROM empleados
    WHERE salario_actual > 0
)
SELECT
    empleado_id,
    puesto_id,
    salario_actual,
    exp(level + x * coalesce(sum(x * y) OVER () / nullif(sum(x * x) OVER (), 0), 0)) AS expected,
    salario_actual / expected AS pay_ratio
FROM centred
