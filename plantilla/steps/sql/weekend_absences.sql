SELECT * FROM (${scan_absences}) WHERE dayname(fecha_inicio) IN ('Saturday', 'Sunday')
