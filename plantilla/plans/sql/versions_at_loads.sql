-- The employee versions that are current after each load.
SELECT load_ts, sees_all, versions.*, fecha_inicio_vigencia AS version_start
FROM (${load_times}) AS loads
JOIN (${scd2_employees}) AS versions
    ON fecha_inicio_vigencia <= load_ts
    AND load_ts < coalesce(fecha_fin_vigencia, TIMESTAMP 'infinity')
