WITH f AS (
  SELECT url, page_no, html FROM fetched_pages WHERE kind = 'search' AND html IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at) = 1
)
SELECT url, page_no, nullif(regexp_extract(html, '<li class="pag-next"><a href="([^"]*)"', 1), '') AS next_url
FROM f
