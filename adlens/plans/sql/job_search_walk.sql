WITH RECURSIVE f AS (
  SELECT url, html FROM fetched_pages WHERE kind = 'search' AND html IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at) = 1
), c AS (
  SELECT url, pos, cards[pos] AS card
  FROM (SELECT url, regexp_extract_all(html, '<div class="new-time"><a href="[^"]*"[^>]*>[^<]*</a><time title="[^"]*"') AS cards FROM f),
       LATERAL (SELECT unnest(generate_series(1, len(cards))) AS pos)
), d AS (
  SELECT url, pos,
    regexp_extract(card, '/(?:jobs/p|internship)/([0-9]+)', 1) AS id,
    CAST(try_strptime(regexp_replace(regexp_replace(regexp_extract(card, '<time title="([^"]*)"', 1),
      '^[A-Za-z]+,\s*', ''), '\s+at\s*', ' at '), '%B %d, %Y at %I:%M%p') AS DATE) AS postdate
  FROM c
), p AS (
  SELECT f.url, nullif(regexp_extract(any_value(html), '<li class="pag-next"><a href="([^"]*)"', 1), '') AS next_url,
    arg_max(postdate, pos) FILTER (id <> '' AND postdate IS NOT NULL) AS last_post_date
  FROM f LEFT JOIN d ON d.url = f.url GROUP BY f.url
), m AS (SELECT coalesce(max(postdate), DATE '2017-12-03') AS watermark FROM job_index),
walk AS (
  SELECT 1 AS step, 'https://jobs.example/search/jobs/?start=0' AS url, ['https://jobs.example/search/jobs/?start=0'] AS seen
  UNION ALL
  SELECT step + 1, next_url, list_append(seen, next_url)
  FROM walk JOIN p ON p.url = walk.url, m
  WHERE next_url IS NOT NULL AND NOT list_contains(seen, next_url)
    AND (last_post_date IS NULL OR last_post_date >= watermark)
)
SELECT step, walk.url, p.url IS NOT NULL AS is_read, last_post_date FROM walk LEFT JOIN p ON p.url = walk.url
