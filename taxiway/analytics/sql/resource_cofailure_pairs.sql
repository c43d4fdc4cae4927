-- uses: hits
WITH counted AS (SELECT id, recurso_id, count(*) OVER (PARTITION BY recurso_id) AS n FROM hits)
SELECT a.recurso_id AS recurso_a, b.recurso_id AS recurso_b, count(*) AS juntas,
    a.n AS incidencias_a, b.n AS incidencias_b, juntas / (a.n + b.n - juntas) AS jaccard,
    juntas * (SELECT count(DISTINCT id) FROM hits) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.recurso_id < b.recurso_id
GROUP BY 1, 2, 4, 5
HAVING juntas >= 3
