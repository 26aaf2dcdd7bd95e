WITH cells AS (
    SELECT *, trim(cell, ' ') AS bare FROM (${sheet_cells}) WHERE cell IS NOT NULL
)
SELECT
    fila_id,
    table_name,
    column_name,
    CASE
        WHEN kind = 'text' AND len(rtrim(cell, ' ')) > size THEN 'too_long'
        WHEN kind = 'boolean' AND lower(bare) NOT IN ('true', 'false') THEN 'unreadable'
        WHEN kind = 'date' AND NOT regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN 'unreadable'
        WHEN kind = 'date' AND (bare < '0001' OR try_cast(bare AS DATE) IS NULL) THEN 'unreadable'
        WHEN kind = 'bigint' AND NOT regexp_full_match(bare, '-?\d+') THEN 'unreadable'
        WHEN kind = 'bigint' AND try_cast(bare AS BIGINT) IS NULL THEN 'overflow'
        WHEN kind = 'decimal' AND NOT regexp_full_match(bare, '-?\d+(\.\d+)?') THEN 'unreadable'
        WHEN kind = 'decimal' AND coalesce(abs(try_cast(bare AS DECIMAL(38, 2))) >= 10 ^ size, true)
            THEN 'overflow'
    END AS problem
FROM cells
WHERE problem IS NOT NULL
