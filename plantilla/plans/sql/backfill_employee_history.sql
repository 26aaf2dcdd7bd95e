WITH events AS (
    SELECT
        *,
        if(cambio_id IS NULL, TIMESTAMP '2024-01-01', fecha_cambio) AS moment,
        if(
            operacion = 'D',
            NULL,
            row(nombre, apellidos, salario_actual, departamento_id, codigo_oficina, jefe_id)
        ) AS state
    FROM (${employee_events})
    QUALIFY row_number() OVER (
        PARTITION BY empleado_id, moment ORDER BY cambio_id DESC NULLS LAST
    ) = 1
),
turning_points AS (
    SELECT *
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY empleado_id ORDER BY moment)
)
SELECT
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
    moment AS fecha_inicio_vigencia,
    lead(moment) OVER (PARTITION BY empleado_id ORDER BY moment) AS fecha_fin_vigencia,
    fecha_fin_vigencia IS NULL AS vigente
FROM turning_points
QUALIFY operacion <> 'D'
