WITH m AS (SELECT max(downloaddate) AS d FROM sector_counts),
changed AS (
  SELECT DISTINCT a.region, a.subregion, a.sector
  FROM sector_counts a JOIN sector_counts b
    ON a.region = b.region AND a.subregion = b.subregion AND a.sector = b.sector
   AND b.downloaddate = a.downloaddate - INTERVAL 2 DAY
  WHERE a.downloaddate >= (SELECT d FROM m) - INTERVAL 5 DAY AND a.totalposts <> b.totalposts
), g AS (
  SELECT region, subregion, sector, arg_max(urlregsector, downloaddate) AS url
  FROM sector_counts SEMI JOIN changed USING (region, subregion, sector)
  WHERE urlregsector IS NOT NULL GROUP BY ALL
), f AS (
  SELECT url, html, CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE) AS fday
  FROM fetched_pages WHERE kind = 'listing' AND html IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at) = 1
), failed AS (
  SELECT url, count(DISTINCT fetched_at) AS n FROM fetched_pages WHERE kind = 'listing' AND html IS NULL GROUP BY url
), cards AS (
  SELECT url, fday, pos, regexp_replace(regexp_extract(infos[pos], '<p class="ads__item__date">([^<]*)', 1),
                                        '^\s+|\s+$', '', 'g') AS dtext
  FROM (SELECT *, regexp_extract_all(html, '<div class="ads__item__info">(.*?)(</div>|$)', 1) AS infos FROM f),
       LATERAL (SELECT unnest(generate_series(1, len(infos))) AS pos)
), dated AS (
  SELECT url, pos, CASE WHEN dtext = 'Today' THEN fday WHEN dtext = 'Yesterday' THEN CAST(fday - INTERVAL 1 DAY AS DATE)
    ELSE CAST(try_strptime(CAST(year(fday) - CASE WHEN month(try_strptime('2000 ' || dtext, '%Y %d %b')) > month(fday)
                                                  THEN 1 ELSE 0 END AS VARCHAR) || ' ' || dtext, '%Y %d %b') AS DATE) END AS postdate
  FROM cards
), last AS (
  SELECT url, arg_max(postdate, pos) AS last_card_date FROM dated WHERE postdate IS NOT NULL GROUP BY url
), n AS (
  SELECT url, greatest(1, coalesce(TRY_CAST(nullif(regexp_extract(regexp_extract(html,
    '<div class="pager rel clr"><input type="submit" class="[^" ]+ ([^" ]*)', 1), '([0-9]+)', 1), '') AS INTEGER), 1)) AS n
  FROM f
), pages AS (
  SELECT region, subregion, sector, CAST(k AS INTEGER) AS page_no, CASE WHEN k = 1 THEN url ELSE url || '?page=' || k END AS url
  FROM (SELECT g.*, coalesce(n.n, 1) AS n FROM g LEFT JOIN n USING (url)), LATERAL (SELECT unnest(range(1, n + 1)) AS k)
), wm AS (
  SELECT i.region, i.subregion, i.jobsector AS sector, max(s.downloaddate) AS watermark
  FROM ad_index i JOIN ad_snapshots s USING (uniqueadid) GROUP BY ALL
), marked AS (
  SELECT pages.*, f.url IS NOT NULL AS is_read,
    coalesce(bool_or(coalesce(last_card_date < coalesce(watermark, DATE '2017-12-02'), false)) OVER (
      PARTITION BY region, subregion, sector ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ended
  FROM pages LEFT JOIN f USING (url) LEFT JOIN last USING (url) LEFT JOIN wm USING (region, subregion, sector)
)
SELECT region, subregion, sector, page_no, marked.url, coalesce(failed.n, 0) AS failed_fetches
FROM marked LEFT JOIN failed USING (url) WHERE NOT ended AND NOT is_read
