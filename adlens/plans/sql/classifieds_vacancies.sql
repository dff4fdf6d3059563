SELECT s.downloaddate, s.uniqueadid, s.postdate, i.jobsector, s.employtype
FROM ad_snapshots s LEFT JOIN ad_index i
  ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
WHERE i.jobsector IS DISTINCT FROM 'Jobs Wanted' AND s.employtype IS DISTINCT FROM 'Job Seeker'
