-- uses: incidents, active
WITH links AS (
    SELECT *, greatest(minutes, 0) / count(*) OVER (PARTITION BY id_vuelo) AS share,
        row_number() OVER (PARTITION BY id_vuelo, kind) AS nth,
        (SELECT count(*) FROM ticket t
         WHERE t.id_vuelo = active.id_vuelo AND estado_boarding IN ('Check-in', 'Embarcado'))
            AS aboard
    FROM active JOIN (
        SELECT id, coalesce(tipo_incidencia, 'Otro') AS kind, unnest(flight_ids) AS id_vuelo
        FROM incidents
    ) USING (id_vuelo)
)
SELECT kind AS tipo_incidencia, count(DISTINCT id) AS incidencias,
    count(DISTINCT id_vuelo) AS vuelos, (sum(aboard) FILTER (nth = 1))::BIGINT AS pasajeros,
    sum(share) AS minutos, sum(share * aboard) AS pasajero_minutos
FROM links GROUP BY 1
