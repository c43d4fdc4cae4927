WITH texts AS (
  SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), places AS (
  SELECT doc_id, unnest(range(1, octet_length(data) + 1)) AS place,
    unnest([data[place:place + 99] FOR place IN range(1, octet_length(data) + 1)]) AS content
  FROM texts
), judged AS (
  SELECT doc_id, place, hex(content[1:1]) AS byte,
    octet_length(content) = 100
      AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
  FROM places
), marked AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
  FROM judged
), edges AS (
  SELECT *,
    removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
  FROM marked
)
SELECT doc_id, count(place) AS n_bytes, count(place) FILTER (removed) AS n_removed,
  count(place) FILTER (opens) AS n_spans,
  sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
    AS kept_sha256
FROM texts LEFT JOIN edges USING (doc_id)
GROUP BY doc_id
