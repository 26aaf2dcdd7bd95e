-- The waiting rows, with the fault that their cells alone show, if any.
SELECT
    *,
    CASE
        WHEN fila_id IN (SELECT fila_id FROM (${check_not_null})) THEN 'missing'
        WHEN fila_id IN (SELECT fila_id FROM (${check_type_bounds})) THEN 'type'
    END AS fault
FROM hojas
