SELECT id, arg_max(estado, fecha_snapshot) AS estado, max(fecha_snapshot) AS ultima_fecha,
    count(*) AS observaciones, count(*) FILTER (changed) AS cambios,
    max(fecha_snapshot) FILTER (changed IS NOT false) AS estado_desde,
    min(fecha_snapshot) FILTER (estado IN ('Retrasado', 'Cancelado')) AS primera_alerta
FROM (
    SELECT *, estado != lag(estado) OVER (PARTITION BY id ORDER BY fecha_snapshot) AS changed
    FROM vuelo_lake
) GROUP BY 1
