WITH days AS (
  SELECT CAST(unnest(generate_series(min(downloaddate), max(downloaddate), INTERVAL 1 DAY)) AS DATE) AS day FROM ad_snapshots
), due AS (
  SELECT d.day, i.uniqueadid, i.postdate FROM days d JOIN ad_index i ON (d.day - i.postdate) BETWEEN 0 AND 98 AND (d.day - i.postdate) % 7 = 0
  WHERE NOT EXISTS (SELECT 1 FROM ad_snapshots s WHERE s.uniqueadid = i.uniqueadid AND s.downloaddate < d.day
                    AND (s.adstatus = 'CLOSED' OR s.postdate <= d.day - 93))
), visits AS (
  SELECT d.day, count(*) AS due, count(s.adstatus) AS seen, count(*) FILTER (s.adstatus = 'NOT FOUND') AS not_found
  FROM due d LEFT JOIN (SELECT uniqueadid, postdate, downloaddate,
                        CASE WHEN bool_or(adstatus = 'NOT FOUND') THEN 'NOT FOUND' ELSE 'SEEN' END AS adstatus
                      FROM ad_snapshots GROUP BY uniqueadid, postdate, downloaddate) s
    ON s.uniqueadid = d.uniqueadid AND s.postdate = d.postdate AND s.downloaddate = d.day
  GROUP BY d.day
)
SELECT day, coalesce(due, 0) AS due, coalesce(seen, 0) AS seen, coalesce(not_found, 0) AS not_found, coalesce(due - seen, 0) AS missed,
  CASE WHEN due > 0 THEN seen / due END AS coverage,
  (SELECT count(*) FROM (SELECT DISTINCT region, subregion FROM region_counts r WHERE r.downloaddate = days.day)) AS subregions_counted,
  (SELECT count(*) FROM (SELECT DISTINCT region, subregion, sector FROM sector_counts c WHERE c.downloaddate = days.day)) AS groups_counted
FROM days LEFT JOIN visits USING (day)
