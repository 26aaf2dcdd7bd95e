WITH covered AS (
    SELECT DISTINCT
        empleado_id, unnest(generate_series(fecha_inicio, fecha_fin, INTERVAL 1 DAY))::DATE AS fecha
    FROM ausencias
),
runs AS (
    SELECT *, fecha - row_number() OVER (PARTITION BY empleado_id ORDER BY fecha)::INTEGER AS run
    FROM covered
),
spells AS (
    SELECT empleado_id, min(fecha) AS spell_start, max(fecha) AS spell_end
    FROM runs
    GROUP BY empleado_id, run
)
SELECT
    empleado_id,
    spell_start,
    spell_end,
    (spell_end - spell_start + 1)::INTEGER AS spell_days,
    count(*) AS absences,
    (spell_start - lag(spell_end) OVER history - 1)::INTEGER AS gap_days
FROM spells
JOIN ausencias USING (empleado_id)
WHERE fecha_fin >= fecha_inicio AND fecha_inicio BETWEEN spell_start AND spell_end
GROUP BY empleado_id, spell_start, spell_end
WINDOW history AS (PARTITION BY empleado_id ORDER BY spell_start)
