WITH m AS (SELECT kind, raw_value, arg_max(mapped_value, line_no) AS mapped_value FROM category_map GROUP BY kind, raw_value),
rm AS (SELECT map(list(raw_value), list(mapped_value)) AS mp FROM m WHERE kind = 'role'),
jobs AS (
  SELECT * FROM (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
  WHERE stat = 'OPEN' QUALIFY row_number() OVER (PARTITION BY uniqueid, postdate ORDER BY downloaddate DESC, tier) = 1
), board AS (
  SELECT 'job_board' AS source, postdate, replace(trim(salary[1]), ',', '') AS s,
    CASE WHEN regexp_full_match(s, '[0-9.]+ EGP Per Month') THEN CAST(split_part(s, ' ', 1) AS DOUBLE)
         WHEN regexp_full_match(s, '[0-9.]+ to [0-9.]+ EGP Per Month') THEN (CAST(split_part(s, ' ', 1) AS DOUBLE) + CAST(split_part(s, ' ', 3) AS DOUBLE)) / 2 END AS pay,
    unnest(list_distinct(list_filter(list_transform(roles[1:3], lambda x: nullif(regexp_replace(coalesce(rm.mp[x], x), '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '')), lambda x: x IS NOT NULL))) AS occupation
  FROM jobs, rm
), site AS (
  SELECT 'classifieds' AS source, s.postdate, CAST(s.compensation AS DOUBLE) AS pay, i.jobsector AS occupation
  FROM ad_snapshots s JOIN ad_index i ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
  WHERE i.jobsector <> 'Jobs Wanted' AND s.employtype IS DISTINCT FROM 'Job Seeker' AND s.adstatus = 'OPEN'
  QUALIFY row_number() OVER (PARTITION BY s.uniqueadid, s.postdate ORDER BY s.downloaddate DESC) = 1
), a AS (
  SELECT source, occupation, CAST(date_trunc('month', postdate) AS DATE) AS month, CASE WHEN pay > 0 THEN pay END AS pay
  FROM (SELECT source, postdate, pay, occupation FROM board UNION ALL SELECT * FROM site)
)
SELECT source, occupation, month, count(*) AS ads, count(pay) AS ads_with_pay, quantile_cont(pay, 0.25) AS pay_low,
  quantile_cont(pay, 0.5) AS pay_median, quantile_cont(pay, 0.75) AS pay_high
FROM a GROUP BY source, occupation, month
