WITH h AS (
  SELECT uniqueid, postdate, downloaddate, num_applicants FROM job_snapshots
  UNION ALL SELECT uniqueid, postdate, downloaddate, num_applicants FROM job_archive
), s AS (
  SELECT uniqueid, postdate, downloaddate, max(num_applicants) AS num_applicants FROM h GROUP BY 1, 2, 3
), a AS (
  SELECT uniqueid, postdate, count(*) AS snapshots, min(downloaddate) AS first_download,
    max(downloaddate) AS last_download,
    min(CASE WHEN num_applicants IS NOT NULL THEN downloaddate END) AS fk,
    max(CASE WHEN num_applicants IS NOT NULL THEN downloaddate END) AS lk,
    arg_min(num_applicants, CASE WHEN num_applicants IS NOT NULL THEN downloaddate END) AS applicants_first,
    arg_max(num_applicants, CASE WHEN num_applicants IS NOT NULL THEN downloaddate END) AS applicants_last
  FROM s GROUP BY uniqueid, postdate
)
SELECT uniqueid, postdate, snapshots, first_download, last_download, applicants_first, applicants_last,
  CASE WHEN lk - fk > 0 THEN (applicants_last - applicants_first) / (lk - fk) END AS applicants_per_day
FROM a
