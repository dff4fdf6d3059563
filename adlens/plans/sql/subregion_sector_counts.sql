WITH p AS (
  SELECT url, fetched_at, region, subregion, html FROM fetched_pages WHERE kind = 'subregion' AND html IS NOT NULL
), l AS (
  SELECT *, regexp_extract_all(html, '<a class="topLink tdnone" href="[^"]*"><span class="link">[^<]*</span><span class="counter nowrap">[^<]*</span>') AS links FROM p
), c AS (
  SELECT url, fetched_at, region, subregion, i AS pos, links[i] AS link FROM l, LATERAL (SELECT unnest(generate_series(1, len(links))) AS i)
), t AS (
  SELECT url, fetched_at, region, subregion, pos,
    regexp_replace(regexp_extract(link, '<span class="link">([^<]*)</span>', 1), '^\s+|\s+$', '', 'g') AS sector,
    regexp_extract(link, 'href="([^"]*)"', 1) AS urlregsector,
    TRY_CAST(nullif(regexp_replace(regexp_replace(regexp_extract(link, '<span class="counter nowrap">([^<]*)</span>', 1), ',', '', 'g'), '^\s+|\s+$', '', 'g'), '') AS BIGINT) AS totalposts
  FROM c
), perpage AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY url, fetched_at, region, subregion, sector ORDER BY pos DESC) = 1
)
SELECT CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE) AS downloaddate, strftime(make_timestamp(epoch_us(fetched_at) + 7200000000), '%H:%M') AS downloadtime, region, subregion, sector, urlregsector, totalposts
FROM perpage
QUALIFY row_number() OVER (PARTITION BY CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE), region, subregion, sector ORDER BY fetched_at, url) = 1
