WITH rows AS (
  SELECT s.uniqueadid, s.postdate, i.jobsector, s.adstatus, s.downloaddate - s.postdate AS age
  FROM ad_snapshots s JOIN ad_index i ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
  WHERE i.jobsector <> 'Jobs Wanted' AND s.employtype IS DISTINCT FROM 'Job Seeker' AND s.downloaddate >= s.postdate
), spans AS (
  SELECT jobsector, coalesce(min(age) FILTER (adstatus = 'CLOSED'), max(age) FILTER (adstatus = 'OPEN')) AS age_days,
         bool_or(adstatus = 'CLOSED') AS ended
  FROM rows GROUP BY uniqueadid, postdate, jobsector
), points AS (
  SELECT DISTINCT jobsector, age_days FROM spans WHERE ended
), counts AS (
  SELECT p.jobsector, p.age_days, count(*) AS at_risk, count(*) FILTER (s.ended AND s.age_days = p.age_days) AS closed
  FROM points p JOIN spans s ON s.jobsector = p.jobsector AND s.age_days >= p.age_days GROUP BY p.jobsector, p.age_days
)
SELECT jobsector, CAST(age_days AS INTEGER) AS age_days, at_risk, closed,
  list_reduce(list(1.0::DOUBLE - closed::DOUBLE / at_risk) OVER (PARTITION BY jobsector ORDER BY age_days), lambda a, b: a * b) AS still_open
FROM counts
