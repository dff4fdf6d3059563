WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT tier, uniqueid, postdate, downloaddate, CAST(downloaddate - postdate AS INTEGER) AS days_posted FROM h
