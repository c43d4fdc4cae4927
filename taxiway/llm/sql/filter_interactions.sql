WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), judged AS (
  SELECT part,
    concat(
      if(len(words) < 200, 'A', ''),
      if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
      if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
      if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
      if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
    ) AS failed,
    doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
    doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
  FROM texts
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
  SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
  SELECT *,
    coalesce(list_min([n FOR n IN range(1, 6) IF contains(failed, filter_order[n])]), 6) AS ends_at
  FROM judged, orders
), steps AS (
  SELECT part, filter_order, step::INTEGER AS step,
    count(*) FILTER (ends_at > step) AS kept,
    count(*) FILTER (ends_at = step) AS removed,
    count(*) FILTER (ends_at < step AND contains(failed, filter_order[step])) AS redundant,
    count(*) FILTER (failed = filter_order[step]) AS unique_fails,
    count(*) FILTER (ends_at = step AND good) AS good_lost,
    count(*) FILTER (ends_at = step AND toxic) AS toxic_lost
  FROM fates, range(1, 6) AS numbers(step)
  GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley,
  filter_order[step] AS "filter"
FROM steps
