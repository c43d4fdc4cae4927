-- uses: incidents, active, roster
WITH RECURSIVE steps AS (
    SELECT id_vuelo, lead(id_vuelo) OVER rotation AS next
    FROM (
        SELECT placa_aeronave, NULL AS id_empleado, id_vuelo, clock FROM active
        UNION ALL SELECT NULL, id_empleado, id_vuelo, clock FROM roster JOIN active USING (id_vuelo)
    )
    WINDOW rotation AS (PARTITION BY placa_aeronave, id_empleado ORDER BY clock, id_vuelo)
    QUALIFY lead(clock) OVER rotation <= clock + INTERVAL 6 HOUR
), walks(id_vuelo, saltos, id_incidencia) AS (
    SELECT id_vuelo, 0, id
    FROM (SELECT id, unnest(flight_ids) AS id_vuelo FROM incidents WHERE weight = 4)
    SEMI JOIN active USING (id_vuelo)
    UNION
    SELECT next, saltos + 1, min(id_incidencia) FROM walks JOIN steps USING (id_vuelo) GROUP BY ALL
)
SELECT DISTINCT ON (id_vuelo) * FROM walks ORDER BY id_vuelo, saltos, id_incidencia
