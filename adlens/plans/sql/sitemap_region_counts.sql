WITH p AS (
  SELECT url, fetched_at, html FROM fetched_pages WHERE kind = 'sitemap' AND html IS NOT NULL
), b AS (
  SELECT *, regexp_extract_all(html, '<div class="bgef pding5_10 marginbott10 margintop20 clr"><a[^>]*>[^<]*</a></div>') AS heads,
            regexp_extract_all(html, '<div class="clr marginbott10"><ul>.*?</ul>') AS lists
  FROM p
), g AS (
  SELECT url, fetched_at, i AS gpos, regexp_extract(heads[i], '<a[^>]*>([^<]*)</a>', 1) AS htext, lists[i] AS lst
  FROM b, LATERAL (SELECT unnest(generate_series(1, least(len(heads), len(lists)))) AS i)
), items AS (
  SELECT url, fetched_at, gpos, htext, j AS ipos, regexp_extract(li[j], '<a[^>]*>([^<]*)</a>', 1) AS stext
  FROM (SELECT *, regexp_extract_all(lst, '<li><a[^>]*>[^<]*</a></li>') AS li FROM g),
       LATERAL (SELECT unnest(generate_series(1, len(li))) AS j)
), parsed AS (
  SELECT url, fetched_at, gpos, ipos,
    regexp_replace(regexp_extract(htext, '^\s*(.*?)\s*\(([0-9,]+)\)\s*$', 1), '^\s+|\s+$', '', 'g') AS region,
    TRY_CAST(replace(regexp_extract(htext, '\(([0-9,]+)\)\s*$', 1), ',', '') AS BIGINT) AS totalregposts,
    regexp_replace(regexp_extract(stext, '^\s*(.*?)\s*\(([0-9,]+)\)\s*$', 1), '^\s+|\s+$', '', 'g') AS subregion,
    TRY_CAST(replace(regexp_extract(stext, '\(([0-9,]+)\)\s*$', 1), ',', '') AS BIGINT) AS subposts
  FROM items
)
SELECT CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE) AS downloaddate, strftime(make_timestamp(epoch_us(fetched_at) + 7200000000), '%H:%M') AS downloadtime, region,
  regexp_replace(lower(region), '\s+(\+ )?', '-', 'g') AS freg, subregion,
  regexp_replace(regexp_replace(lower(subregion), '[\s()+?|''.]', '-', 'g'), '-+', '-', 'g') AS fsubreg,
  totalregposts, subposts
FROM parsed
QUALIFY row_number() OVER (PARTITION BY CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE), region, subregion ORDER BY fetched_at, gpos, ipos) = 1
