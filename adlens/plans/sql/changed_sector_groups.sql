WITH m AS (SELECT max(downloaddate) AS d FROM sector_counts)
SELECT DISTINCT a.region, a.subregion, a.sector
FROM sector_counts a JOIN sector_counts b
  ON a.region = b.region AND a.subregion = b.subregion AND a.sector = b.sector
 AND b.downloaddate = a.downloaddate - INTERVAL 2 DAY
WHERE a.downloaddate >= (SELECT d FROM m) - INTERVAL 5 DAY
  AND a.totalposts <> b.totalposts
