WITH p AS (
  SELECT url, fetched_at, page_no, region, subregion, sector, html, CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE) AS fday
  FROM fetched_pages WHERE kind = 'listing' AND html IS NOT NULL
), arr AS (
  SELECT *, regexp_extract_all(html, '<div class="ads__item__info">(.*?)(</div>|$)', 1) AS infos,
            regexp_extract_all(html, '<div class="ads__item__photos-holder">(.*?)(</div>|$)', 1) AS holders
  FROM p
), c AS (
  SELECT url, fetched_at, page_no, region, subregion, sector, fday, i AS pos, infos[i] AS info, holders[i] AS holder
  FROM arr, LATERAL (SELECT unnest(generate_series(1, len(infos))) AS i)
), raw AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(info, '\{id:([0-9]+)\}', 1), '') AS BIGINT) AS uniqueadid,
    regexp_replace(regexp_extract(info, '<p class="ads__item__date">([^<]*)', 1), '^\s+|\s+$', '', 'g') AS dtext,
    regexp_extract(info, 'class="ads__item__title" href="([^"]*)"', 1) AS href,
    regexp_extract(coalesce(holder, ''), '<img src="([^"]*)"', 1) AS img
  FROM c
), cards AS (
  SELECT url, fetched_at, page_no, pos, region, subregion, sector AS jobsector, uniqueadid,
    CASE WHEN dtext = 'Today' THEN fday
         WHEN dtext = 'Yesterday' THEN CAST(fday - INTERVAL 1 DAY AS DATE)
         WHEN try_strptime('2000 ' || dtext, '%Y %d %b') IS NOT NULL THEN CAST(try_strptime(
           CAST(CASE WHEN month(try_strptime('2000 ' || dtext, '%Y %d %b')) > month(fday) THEN year(fday) - 1
                     ELSE year(fday) END AS VARCHAR) || ' ' || dtext, '%Y %d %b') AS DATE) END AS postdate,
    CASE WHEN ends_with(img, 'jobs-services-thumb.png') THEN 0 ELSE 1 END AS i_photo,
    CASE WHEN contains(info, 'ads__item__paidicon') THEN 1 ELSE 0 END AS i_featured,
    nullif(regexp_extract(href, '/ad/[^#?]*'), '') AS urllinkshort
  FROM raw
), firstcards AS (
  SELECT * FROM cards WHERE uniqueadid IS NOT NULL AND postdate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uniqueadid, postdate ORDER BY fetched_at, page_no, pos) = 1
),
new AS (
  SELECT region, subregion, jobsector FROM firstcards f
  WHERE NOT EXISTS (SELECT 1 FROM ad_index i WHERE i.uniqueadid = f.uniqueadid AND i.postdate = f.postdate)
), t AS (
  SELECT region, subregion, jobsector, 1 AS b, 0 AS a FROM ad_index
  UNION ALL SELECT region, subregion, jobsector, 0, 1 FROM new
)
SELECT region, subregion, jobsector, CAST(sum(b) AS BIGINT) AS rows_before,
       CAST(sum(b) + sum(a) AS BIGINT) AS rows_after, CAST(sum(a) AS BIGINT) AS rows_added
FROM t GROUP BY region, subregion, jobsector
