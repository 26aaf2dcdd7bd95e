SELECT ausencia_id, lower(trim(tipo_ausencia, ' ')) AS absence_type FROM ausencias
