SELECT s.userhref, count(DISTINCT s.uniqueadid) AS ads, count(*) AS snapshots,
  count(DISTINCT i.jobsector) AS sectors, min(s.downloaddate) AS first_seen, max(s.downloaddate) AS last_seen
FROM ad_snapshots s LEFT JOIN ad_index i ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
WHERE s.userhref IS NOT NULL
GROUP BY s.userhref
