-- The waiting rows with the cells that constraints look at typed, and null where they don't fit.
WITH unfit AS (
    SELECT fila_id, list(column_name) AS bad FROM (${check_type_bounds}) GROUP BY ALL
)
SELECT hojas.* REPLACE (
    if('puesto_id' IN bad, NULL, try_cast(puesto_id AS BIGINT)) AS puesto_id,
    if('capacitacion_id' IN bad, NULL, try_cast(capacitacion_id AS BIGINT)) AS capacitacion_id,
    if('calificacion' IN bad, NULL, try_cast(calificacion AS DECIMAL(18, 2))) AS calificacion,
    if('fecha_inicio' IN bad, NULL, try_cast(fecha_inicio AS DATE)) AS fecha_inicio,
    if('fecha_fin' IN bad, NULL, try_cast(fecha_fin AS DATE)) AS fecha_fin
)
FROM hojas
LEFT JOIN unfit USING (fila_id)
