-- uses: hits
WITH spans AS (
    SELECT recurso_id,
        greatest(epoch(reported), epoch(TIMESTAMP '2026-03-01'))::BIGINT AS down,
        least(epoch(closed), epoch(TIMESTAMP '2026-04-25'))::BIGINT AS up
    FROM hits WHERE reported IS NOT NULL AND down < up
), depth AS (
    SELECT recurso_id, moment, sum(change) AS net,
        sum(net) OVER (PARTITION BY recurso_id ORDER BY moment) AS still_down
    FROM (SELECT recurso_id, unnest([down, up]) AS moment, unnest([1, -1]) AS change FROM spans)
    GROUP BY 1, 2
), outages AS (
    SELECT recurso_id,
        moment - lag(moment) OVER (PARTITION BY recurso_id ORDER BY moment) AS seconds
    FROM depth WHERE still_down IN (0, net) QUALIFY still_down = 0
)
SELECT recurso_id, count(seconds) AS caidas, coalesce(sum(seconds), 0)::BIGINT AS segundos_caido,
    coalesce(max(seconds), 0) AS caida_max_segundos,
    1 - segundos_caido / (55 * 86400) AS disponibilidad
FROM (SELECT DISTINCT id AS recurso_id FROM recursos) LEFT JOIN outages USING (recurso_id)
GROUP BY 1
