-- uses: active
SELECT id_vuelo, if(mangas = 0, 'sin_manga', 'manga_pequena') AS hallazgo, mangas, mangas_pequenas,
    clase
FROM (
    SELECT id_vuelo, clase, count(DISTINCT r.id) AS mangas,
        count(DISTINCT r.id) FILTER (
            r.manga.clase_max SIMILAR TO '[A-F]' AND clase SIMILAR TO '[A-F]'
            AND r.manga.clase_max < clase
        ) AS mangas_pequenas
    FROM active
    LEFT JOIN aeronave ON placa = placa_aeronave
    LEFT JOIN asignaciones ON vuelo_id = id_vuelo
    LEFT JOIN recursos r ON r.id = recurso_id AND r.tipo = 'manga'
    GROUP BY 1, 2
) WHERE mangas = 0 OR mangas_pequenas > 0
