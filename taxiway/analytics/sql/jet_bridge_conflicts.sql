-- uses: active
WITH uses AS (
    SELECT DISTINCT recurso_id AS id_recurso, id_vuelo, coalesce(hora_real, hora_programada) AS hora
    FROM asignaciones JOIN active ON vuelo_id = id_vuelo
    WHERE recurso_id IN (SELECT id FROM recursos WHERE tipo = 'manga')
)
SELECT a.*, count(*) AS conflictos,
    min(abs(epoch_us(a.hora) - epoch_us(b.hora))) / 6e7 AS separacion_min
FROM uses a JOIN uses b ON a.id_recurso = b.id_recurso AND a.id_vuelo != b.id_vuelo
WHERE abs(epoch_us(a.hora) - epoch_us(b.hora)) < 45 * 6e7
GROUP BY ALL
