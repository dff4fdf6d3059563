WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), t AS (SELECT *, regexp_replace(experience_needed, '^\s+|\s+$', '', 'g') AS e FROM h)
SELECT tier, uniqueid, postdate, downloaddate,
  CASE WHEN e IS NULL THEN NULL
       WHEN regexp_full_match(e, '([0-9]+) to ([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '^([0-9]+) to', 1) AS INTEGER)
       WHEN regexp_full_match(e, 'More than ([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '([0-9]+)', 1) AS INTEGER)
       WHEN regexp_full_match(e, 'Less than ([0-9]+) years') THEN 0
       WHEN regexp_full_match(e, '([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '([0-9]+)', 1) AS INTEGER)
       ELSE 0 END AS experience_min,
  CASE WHEN e IS NULL THEN NULL
       WHEN regexp_full_match(e, '([0-9]+) to ([0-9]+) years') THEN TRY_CAST(regexp_extract(e, 'to ([0-9]+) years', 1) AS INTEGER)
       WHEN regexp_full_match(e, 'More than ([0-9]+) years') THEN 30
       WHEN regexp_full_match(e, 'Less than ([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '([0-9]+)', 1) AS INTEGER)
       WHEN regexp_full_match(e, '([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '([0-9]+)', 1) AS INTEGER)
       ELSE 30 END AS experience_max
FROM t
