WITH sources AS (
    SELECT load_ts, events.*
    FROM (${load_times}) AS loads
    JOIN (
        SELECT * FROM departamentos_cambios
        UNION ALL BY NAME
        SELECT TIMESTAMP '-infinity' AS fecha_cambio, 'I' AS operacion, * FROM departamentos
    ) AS events ON fecha_cambio < load_ts
    QUALIFY row_number() OVER (
        PARTITION BY load_ts, departamento_id ORDER BY fecha_cambio DESC, cambio_id DESC
    ) = 1
),
openings AS (
    SELECT *, row(nombre, codigo_oficina) AS tracked
    FROM sources
    WHERE operacion <> 'D'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY departamento_id ORDER BY load_ts
    )
)
SELECT
    row_number() OVER (ORDER BY load_ts, departamento_id)::INTEGER AS dept_sk,
    departamento_id,
    nombre,
    codigo_oficina,
    load_ts AS fecha_inicio_vigencia,
    lead(load_ts) OVER (PARTITION BY departamento_id ORDER BY load_ts) AS fecha_fin_vigencia,
    fecha_fin_vigencia IS NULL AS vigente
FROM openings
