WITH f AS (
  SELECT url, html FROM fetched_pages WHERE kind = 'listing' AND page_no = 1 AND html IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at) = 1
), n AS (
  SELECT url, coalesce(TRY_CAST(nullif(regexp_extract(
      regexp_extract(html, '<div class="pager rel clr"><input type="submit" class="[^" ]+ ([^" ]*)', 1),
      '([0-9]+)', 1), '') AS INTEGER), 1) AS n
  FROM f
)
SELECT url AS source_url, CAST(k AS INTEGER) AS page_no,
  CASE WHEN k = 1 THEN url ELSE url || '?page=' || CAST(k AS VARCHAR) END AS url
FROM n, LATERAL (SELECT unnest(range(1, greatest(n, 1) + 1)) AS k)
