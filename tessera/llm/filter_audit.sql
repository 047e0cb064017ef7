-- What five filters remove from each source in every order; see filter_audit.py.
WITH bare AS (
    SELECT doc_id, coalesce(text, '') AS text, coalesce(source, '') AS part FROM documents
), words AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS word, min(doc_id) OVER (PARTITION BY text) AS first
    FROM bare
), fails AS (
    SELECT w.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           concat(CASE WHEN len(word) < 50 THEN 'A' ELSE '' END,
                  CASE WHEN 100 * len(list_distinct(word)) < 65 * len(word) THEN 'B' ELSE '' END,
                  CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) THEN 'C' ELSE '' END,
                  CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END,
                  CASE WHEN first < w.doc_id THEN 'E' ELSE '' END) AS failed
    FROM words w LEFT JOIN labels l ON l.doc_id = w.doc_id
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS own, filter_order[1:step - 1] AS earlier
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), combinations AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM fails GROUP BY part, failed
), judged AS (
    SELECT *, contains(failed, own) AS fails_own, translate(failed, earlier, '') <> failed AS gone
    FROM combinations, steps
), counted AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT gone AND NOT fails_own), 0) AS kept,
           coalesce(sum(n) FILTER (NOT gone AND fails_own), 0) AS removed,
           coalesce(sum(n) FILTER (gone AND fails_own), 0) AS redundant,
           coalesce(sum(n) FILTER (failed = own), 0) AS unique_fails,
           coalesce(sum(good) FILTER (NOT gone AND fails_own), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (NOT gone AND fails_own), 0) AS toxic_lost
    FROM judged GROUP BY part, filter_order, step, own
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, own) AS shapley
FROM counted
