-- uses: incidents
SELECT day::DATE AS fecha, weight::INT AS peso, count(*) AS abiertas,
    count(*) FILTER (epoch(day) - epoch(reported) > 72 * 3600) AS mas_de_72h,
    avg(epoch(day) - epoch(reported)) / 3600 AS edad_media_horas,
    first(id ORDER BY reported, id) AS id_mas_antigua
FROM generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-04-25', INTERVAL 1 DAY) days(day)
JOIN incidents ON epoch(reported) <= epoch(day) AND coalesce(epoch(closed) > epoch(day), true)
GROUP BY 1, 2
