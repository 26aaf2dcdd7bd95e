WITH proper AS (FROM ausencias WHERE fecha_fin >= fecha_inicio)
SELECT
    this.ausencia_id,
    this.empleado_id,
    count(*) AS overlap_count,
    min(other.ausencia_id) FILTER (
        other.ausencia_id < this.ausencia_id
        AND other.tipo_ausencia = this.tipo_ausencia
        AND other.fecha_inicio = this.fecha_inicio
        AND other.fecha_fin = this.fecha_fin
    ) AS duplicate_of
FROM proper AS this
JOIN proper AS other
    ON other.empleado_id = this.empleado_id
    AND other.ausencia_id <> this.ausencia_id
    AND other.fecha_inicio <= this.fecha_fin
    AND other.fecha_fin >= this.fecha_inicio
GROUP BY this.ausencia_id, this.empleado_id
