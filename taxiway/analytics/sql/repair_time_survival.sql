-- uses: incidents
WITH lives AS (
    SELECT coalesce(tipo_incidencia, 'Otro') AS kind,
        TIMESTAMPTZ '2026-04-25 00:00:00Z' AS as_of, coalesce(closed <= as_of, false) AS repaired,
        floor((epoch(if(repaired, closed, as_of)) - epoch(reported)) / 60)::BIGINT AS minutes
    FROM incidents WHERE reported <= as_of AND minutes >= 0
), steps AS (
    SELECT kind, minutes, count(*) AS reparadas,
        (SELECT count(*) FROM lives o WHERE o.kind = l.kind AND o.minutes >= l.minutes) AS en_riesgo
    FROM lives l WHERE repaired GROUP BY kind, minutes
)
SELECT kind AS tipo_incidencia, minutes AS minutos, en_riesgo, reparadas,
    product(1 - reparadas / en_riesgo) OVER (PARTITION BY kind ORDER BY minutes) AS prob_abierta
FROM steps
