WITH sources AS (
    SELECT load_ts, events.*
    FROM (${load_times}) AS loads
    JOIN (
        ${employee_events}
    ) AS events ON fecha_cambio < load_ts
    QUALIFY row_number() OVER (
        PARTITION BY load_ts, empleado_id ORDER BY fecha_cambio DESC, cambio_id DESC
    ) = 1
),
openings AS (
    SELECT *, row(nombre, apellidos, salario_actual, departamento_id, codigo_oficina, jefe_id) AS tracked
    FROM sources
    WHERE operacion <> 'D'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY empleado_id ORDER BY load_ts
    )
)
SELECT
    row_number() OVER (ORDER BY load_ts, empleado_id) AS emp_sk,
    empleado_id,
    nombre,
    apellidos,
    genero,
    fecha_nacimiento,
    fecha_contratacion,
    salario_actual::DECIMAL(12, 2) AS salario_actual,
    departamento_id,
    codigo_oficina,
    jefe_id,
    load_ts AS fecha_inicio_vigencia,
    lead(load_ts) OVER (PARTITION BY empleado_id ORDER BY load_ts) AS fecha_fin_vigencia,
    fecha_fin_vigencia IS NULL AS vigente
FROM openings
