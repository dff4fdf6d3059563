WITH s AS (
  SELECT s.downloaddate, s.uniqueadid, s.postdate, s.pageviews, i.region, i.subregion, i.jobsector
  FROM ad_snapshots s LEFT JOIN ad_index i ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
), c AS (
  SELECT region, subregion, sector, downloaddate, max(totalposts) AS totalposts FROM sector_counts WHERE totalposts IS NOT NULL GROUP BY ALL
)
SELECT s.downloaddate, s.uniqueadid, s.postdate, s.pageviews, c.totalposts AS competing_ads, c.downloaddate AS counted_on
FROM s ASOF LEFT JOIN c ON s.region = c.region AND s.subregion = c.subregion AND s.jobsector = c.sector AND s.downloaddate >= c.downloaddate
