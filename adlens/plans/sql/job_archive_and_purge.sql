WITH fin AS (
  SELECT DISTINCT uniqueid FROM job_snapshots
  WHERE stat = 'CLOSED' OR DATE '2017-12-31' - postdate >= 57
), newarch AS (
  SELECT * FROM job_archive
  UNION ALL
  SELECT s.* FROM job_snapshots s
  WHERE s.uniqueid IN (SELECT uniqueid FROM fin)
    AND NOT EXISTS (SELECT 1 FROM job_archive a WHERE a.uniqueid = s.uniqueid AND a.postdate = s.postdate
                    AND a.downloaddate = s.downloaddate)
), live AS (
  SELECT * FROM job_snapshots WHERE uniqueid NOT IN (SELECT uniqueid FROM newarch)
)
SELECT 'archive' AS tier, uniqueid, postdate, downloaddate, downloadtime, stat, num_applicants, jobtitle, company FROM newarch
UNION ALL
SELECT 'live', uniqueid, postdate, downloaddate, downloadtime, stat, num_applicants, jobtitle, company FROM live
