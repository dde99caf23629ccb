-- What five filters remove from each source in each of their 120 orders: every order is tried on every set of failed filters.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts
), failed AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN doc_id > first_id THEN 'E' ELSE '' END AS fails
    FROM words LEFT JOIN labels USING (doc_id)
), sets AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM failed GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), tried AS (
    SELECT part, filter_order, fails, n, good, toxic,
           (SELECT min(strpos(filter_order, f)) FROM unnest(string_split(nullif(fails, ''), '')) AS t(f)) AS gone_at
    FROM sets, orders
), steps AS (
    SELECT part, filter_order, step, substr(filter_order, step, 1) AS filter,
           coalesce(sum(n) FILTER (gone_at IS NULL OR gone_at > step), 0) AS kept,
           coalesce(sum(n) FILTER (gone_at = step), 0) AS removed,
           coalesce(sum(n) FILTER (gone_at < step AND contains(fails, substr(filter_order, step, 1))), 0) AS redundant,
           coalesce(sum(n) FILTER (fails = substr(filter_order, step, 1)), 0) AS unique_fails,
           coalesce(sum(good) FILTER (gone_at = step), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (gone_at = step), 0) AS toxic_lost
    FROM tried, range(1, 6) AS s(step)
    GROUP BY part, filter_order, step
)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM steps
