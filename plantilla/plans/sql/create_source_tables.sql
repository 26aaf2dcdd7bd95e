-- For exports that have their required values and keys.
WITH offices AS (
    FROM oficinas
    WHERE greatest(len(rtrim(codigo_oficina, ' ')), len(rtrim(codigo_postal, ' '))) <= 20
        AND len(rtrim(telefono, ' ')) <= 20
        AND len(rtrim(COLUMNS(['ciudad', 'pais', 'region']), ' ')) <= 50
        AND len(rtrim(COLUMNS(['nombre', 'direccion']), ' ')) <= 100
),
departments AS (
    FROM departamentos
    SEMI JOIN offices USING (codigo_oficina)
    WHERE len(rtrim(departamento_id, ' ')) <= 20 AND len(rtrim(nombre, ' ')) <= 50
),
positions AS (
    FROM puestos
    WHERE len(rtrim(nombre, ' ')) <= 50
        AND len(rtrim(nivel_salarial, ' ')) <= 20
        AND salario_maximo >= salario_minimo
),
courses AS (
    FROM capacitaciones
    WHERE len(rtrim(nombre, ' ')) <= 150
        AND coalesce(len(rtrim(proveedor, ' ')), 0) <= 100
        AND fecha_fin >= fecha_inicio
),
employees AS (
    FROM empleados
    SEMI JOIN offices USING (codigo_oficina)
    SEMI JOIN departments USING (departamento_id)
    SEMI JOIN positions USING (puesto_id)
    WHERE len(rtrim(empleado_id, ' ')) <= 20
        AND coalesce(len(rtrim(COLUMNS(['genero', 'telefono', 'jefe_id']), ' ')), 0) <= 20
        AND coalesce(len(rtrim(estado_civil, ' ')), 0) <= 50
        AND len(rtrim(COLUMNS(['nombre', 'apellidos', 'email']), ' ')) <= 100
        AND email IN (SELECT email FROM empleados GROUP BY ALL HAVING count(*) = 1)
),
absences AS (
    FROM ausencias
    SEMI JOIN employees USING (empleado_id)
    WHERE len(rtrim(tipo_ausencia, ' ')) <= 100 AND fecha_fin >= fecha_inicio
),
reviews AS (
    FROM evaluaciones
    SEMI JOIN employees USING (empleado_id)
    WHERE calificacion BETWEEN 1 AND 5 AND evaluador_id IN (SELECT empleado_id FROM employees)
),
enrolments AS (
    FROM empleados_capacitaciones
    SEMI JOIN employees USING (empleado_id)
    SEMI JOIN courses USING (capacitacion_id)
    WHERE len(rtrim(estado, ' ')) <= 20 AND coalesce(calificacion, 0) BETWEEN 0 AND 100
),
counted (table_name, rows_given, rows_stored, total_days) AS (
    SELECT 'oficinas', (SELECT count(*) FROM oficinas), count(*), NULL FROM offices
    UNION ALL
    SELECT 'departamentos', (SELECT count(*) FROM departamentos), count(*), NULL FROM departments
    UNION ALL
    SELECT 'puestos', (SELECT count(*) FROM puestos), count(*), NULL FROM positions
    UNION ALL
    SELECT 'empleados', (SELECT count(*) FROM empleados), count(*), NULL FROM employees
    UNION ALL
    SELECT 'evaluaciones', (SELECT count(*) FROM evaluaciones), count(*), NULL FROM reviews
    UNION ALL
    SELECT
        'empleados_capacitaciones', (SELECT count(*) FROM empleados_capacitaciones), count(*), NULL
    FROM enrolments
    UNION ALL
    SELECT
        'capacitaciones', (SELECT count(*) FROM capacitaciones), count(*),
        sum(fecha_fin - fecha_inicio + 1)
    FROM courses
    UNION ALL
    SELECT
        'ausencias', (SELECT count(*) FROM ausencias), count(*), sum(fecha_fin - fecha_inicio + 1)
    FROM absences
)
SELECT
    table_name,
    rows_stored,
    rows_given - rows_stored AS rows_rejected,
    total_days::BIGINT AS total_days
FROM counted
