WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT downloaddate, 'uniqueid' AS column_name, count(uniqueid) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'postdate' AS column_name, count(postdate) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'posttime' AS column_name, count(posttime) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'downloadtime' AS column_name, count(downloadtime) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'stat' AS column_name, count(stat) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'jobtitle' AS column_name, count(jobtitle) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'company' AS column_name, count(company) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'location' AS column_name, count(location) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_applicants' AS column_name, count(num_applicants) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_vacancies' AS column_name, count(num_vacancies) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_seen' AS column_name, count(num_seen) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_shortlisted' AS column_name, count(num_shortlisted) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'num_rejected' AS column_name, count(num_rejected) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'experience_needed' AS column_name, count(experience_needed) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'career_level' AS column_name, count(career_level) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'job_type' AS column_name, count(job_type) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'salary' AS column_name, count(salary) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'education_level' AS column_name, count(education_level) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'gender' AS column_name, count(gender) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'travel_frequency' AS column_name, count(travel_frequency) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'languages' AS column_name, count(languages) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'vacancies' AS column_name, count(vacancies) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'roles' AS column_name, count(roles) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'keywords' AS column_name, count(keywords) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'requirements' AS column_name, count(requirements) AS non_null FROM h GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'industries' AS column_name, count(industries) AS non_null FROM h GROUP BY downloaddate
