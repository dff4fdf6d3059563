WITH p AS (
  SELECT fetched_at, page_no, html FROM fetched_pages WHERE kind = 'search' AND html IS NOT NULL
), c AS (
  SELECT fetched_at, page_no, unnest(generate_series(1, len(cards))) AS pos, cards
  FROM (SELECT *, regexp_extract_all(html, '<div class="new-time"><a href="[^"]*"[^>]*>[^<]*</a><time title="[^"]*"') AS cards FROM p)
), t AS (
  SELECT fetched_at, page_no, pos,
    regexp_extract(cards[pos], '<a href="([^"]*)"', 1) AS href,
    regexp_extract(cards[pos], '<time title="([^"]*)"', 1) AS title
  FROM c
), typed AS (
  SELECT fetched_at, page_no, pos,
    TRY_CAST(nullif(regexp_extract(href, '/(?:jobs/p|internship)/([0-9]+)', 1), '') AS BIGINT) AS uniqueid,
    regexp_replace(href, '\?.*$', '') AS urls, title AS urlpostdatetime,
    CAST(try_strptime(regexp_replace(regexp_replace(title, '^[A-Za-z]+,\s*', ''), '\s+at\s*', ' at '),
                      '%B %d, %Y at %I:%M%p') AS DATE) AS postdate
  FROM t
)
SELECT uniqueid, urls, urlpostdatetime, postdate FROM typed
WHERE uniqueid IS NOT NULL AND postdate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uniqueid, postdate ORDER BY fetched_at, page_no, pos) = 1
