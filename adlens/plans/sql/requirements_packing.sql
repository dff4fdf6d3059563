WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT tier, uniqueid, postdate, downloaddate,
  CAST(coalesce(len(requirements), 0) AS INTEGER) AS requirements_num,
  CASE WHEN len(requirements) > 0 THEN array_to_string(requirements, '>') END AS requirements_text
FROM h
