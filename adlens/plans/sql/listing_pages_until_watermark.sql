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
firstfetch AS (
  SELECT region, subregion, sector, page_no, url, fetched_at FROM p
  QUALIFY row_number() OVER (PARTITION BY region, subregion, sector, page_no ORDER BY fetched_at, url) = 1
), firstpage AS (
  SELECT c.region, c.subregion, c.jobsector AS sector, c.page_no, c.pos, c.postdate
  FROM cards c JOIN firstfetch f ON c.region = f.region AND c.subregion = f.subregion AND c.jobsector = f.sector
   AND c.page_no = f.page_no AND c.url = f.url AND c.fetched_at = f.fetched_at
  WHERE c.postdate IS NOT NULL
), last AS (
  SELECT region, subregion, sector, page_no, arg_max(postdate, pos) AS last_card_date
  FROM firstpage GROUP BY region, subregion, sector, page_no
), wm AS (
  SELECT g.region, g.subregion, g.sector,
    coalesce((SELECT max(s.downloaddate) FROM ad_index i JOIN ad_snapshots s ON s.uniqueadid = i.uniqueadid
              WHERE i.region = g.region AND i.subregion = g.subregion AND i.jobsector = g.sector),
             DATE '2017-12-02') AS watermark
  FROM (SELECT DISTINCT region, subregion, sector FROM last) g
), marked AS (
  SELECT l.*, w.watermark,
    coalesce(sum(CASE WHEN l.last_card_date < w.watermark THEN 1 ELSE 0 END) OVER (
      PARTITION BY l.region, l.subregion, l.sector ORDER BY l.page_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops
  FROM last l JOIN wm w ON l.region = w.region AND l.subregion = w.subregion AND l.sector = w.sector
)
SELECT region, subregion, sector, page_no, last_card_date, watermark FROM marked WHERE stops = 0
