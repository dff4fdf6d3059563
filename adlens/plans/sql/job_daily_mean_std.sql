WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT downloaddate, 'num_applicants' AS column_name, avg(num_applicants) AS mean, stddev_samp(num_applicants) AS stddev FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_vacancies' AS column_name, avg(num_vacancies) AS mean, stddev_samp(num_vacancies) AS stddev FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_seen' AS column_name, avg(num_seen) AS mean, stddev_samp(num_seen) AS stddev FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_shortlisted' AS column_name, avg(num_shortlisted) AS mean, stddev_samp(num_shortlisted) AS stddev FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_rejected' AS column_name, avg(num_rejected) AS mean, stddev_samp(num_rejected) AS stddev FROM h GROUP BY downloaddate
