WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), t AS (SELECT *, regexp_replace(vacancies, '^\s+|\s+$', '', 'g') AS v FROM h)
SELECT tier, uniqueid, postdate, downloaddate,
  CASE WHEN v IS NULL THEN NULL
       WHEN regexp_full_match(v, '[0-9]+ open positions?') THEN TRY_CAST(regexp_extract(v, '^([0-9]+)', 1) AS BIGINT)
       ELSE 1 END AS open_positions
FROM t
