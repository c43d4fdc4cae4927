-- uses: hits
WITH RECURSIVE known AS (FROM hits WHERE recurso_id IN (SELECT id FROM recursos)),
links AS (
    SELECT a.recurso_id, b.recurso_id AS neighbour
    FROM known a JOIN known b ON a.id = b.id AND a.recurso_id != b.recurso_id
    GROUP BY ALL HAVING count(*) >= 3
), reaches(recurso_id, root) AS (
    SELECT id, id FROM recursos
    UNION SELECT neighbour, root FROM reaches JOIN links USING (recurso_id) WHERE root < neighbour
)
SELECT recurso_id, min(root) AS grupo, count(*) OVER (PARTITION BY min(root)) AS tamano,
    (SELECT count(*) FROM links WHERE links.recurso_id = reaches.recurso_id) AS vecinos
FROM reaches GROUP BY 1
