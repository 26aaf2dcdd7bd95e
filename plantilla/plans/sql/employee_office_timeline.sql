WITH employees AS (${backfill_employee_history}),
departments AS (${scd2_departments}),
offices AS (${scd2_offices}),
cuts AS (
    SELECT *, fecha_inicio_vigencia AS valid_from FROM employees
    UNION
    SELECT employees.*, departments.fecha_inicio_vigencia
    FROM employees JOIN departments USING (departamento_id)
    UNION
    SELECT employees.*, offices.fecha_inicio_vigencia
    FROM employees JOIN offices USING (codigo_oficina)
),
pieces AS (
    SELECT
        empleado_id,
        valid_from,
        coalesce(lead(valid_from) OVER one_version, fecha_fin_vigencia) AS valid_to,
        departamento_id,
        codigo_oficina
    FROM cuts
    WHERE valid_from >= fecha_inicio_vigencia AND (vigente OR valid_from < fecha_fin_vigencia)
    WINDOW one_version AS (PARTITION BY empleado_id, fecha_inicio_vigencia ORDER BY valid_from)
)
SELECT
    empleado_id,
    valid_from,
    valid_to,
    pieces.departamento_id,
    departments.nombre AS department_name,
    pieces.codigo_oficina,
    offices.nombre AS office_name,
    pais
FROM pieces
ASOF LEFT JOIN departments
    ON departments.departamento_id = pieces.departamento_id
    AND valid_from >= departments.fecha_inicio_vigencia
ASOF LEFT JOIN offices
    ON offices.codigo_oficina = pieces.codigo_oficina
    AND valid_from >= offices.fecha_inicio_vigencia
