WITH described AS (
    SELECT
        *,
        coalesce(nullif(lower(trim(genero, ' ')), ''), 'unknown') AS gender,
        CASE
            WHEN fecha_nacimiento > DATE '1994-01-01' THEN 'under_30'
            WHEN fecha_nacimiento > DATE '1974-01-01' THEN '30_to_49'
            ELSE '50_plus'
        END AS age_group
    FROM empleados
)
SELECT
    departamento_id,
    gender,
    age_group,
    count(*) AS headcount,
    sum(salario_actual)::DECIMAL(20, 2) AS payroll,
    avg(DATE '2024-01-01' - fecha_contratacion) AS mean_tenure_days
FROM described
GROUP BY CUBE (departamento_id, gender, age_group)
HAVING count(*) > 0
