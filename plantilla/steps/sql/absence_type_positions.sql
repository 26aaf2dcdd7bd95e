SELECT
    ausencia_id,
    CASE tipo_ausencia
        WHEN 'Vacaciones' THEN 1
        WHEN 'Enfermedad' THEN 2
        WHEN 'Permiso Personal' THEN 3
        WHEN 'Licencia Médica' THEN 4
        ELSE 0
    END::BIGINT AS list_position
FROM ausencias
