WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT tier, uniqueid, postdate, downloaddate,
  CASE WHEN company IS NOT NULL AND company <> 'NA' AND contains(company, 'Confidential Company') THEN 1 ELSE 0 END AS no_company_identity,
  CASE WHEN job_type IS NOT NULL AND job_type <> 'NA' AND contains(job_type, 'Full Time') THEN 1 ELSE 0 END AS fulltime,
  CASE WHEN job_type IS NOT NULL AND job_type <> 'NA' AND contains(job_type, 'Part Time') THEN 1 ELSE 0 END AS parttime,
  CASE WHEN job_type IS NOT NULL AND job_type <> 'NA' AND contains(job_type, 'Contract') THEN 1 ELSE 0 END AS contract,
  CASE WHEN education_level IS NOT NULL AND education_level <> 'NA' AND NOT contains(education_level, 'Some Schooling at least') THEN 1 ELSE 0 END AS min_bachelors,
  CASE WHEN gender IS NOT NULL AND gender <> 'NA' AND contains(gender, 'Females') THEN 1 ELSE 0 END AS gender_female,
  CASE WHEN gender IS NOT NULL AND gender <> 'NA' AND contains(gender, 'Males') THEN 1 ELSE 0 END AS gender_male,
  CASE WHEN travel_frequency IS NOT NULL AND travel_frequency <> 'NA' THEN 1 ELSE 0 END AS some_travel,
  CASE WHEN coalesce(len(list_filter(languages, lambda x: contains(x, 'English'))) > 0, false) THEN 1 ELSE 0 END AS language_english,
  CASE WHEN coalesce(len(list_filter(languages, lambda x: contains(x, 'Arabic'))) > 0, false) THEN 1 ELSE 0 END AS language_arabic,
  CASE WHEN coalesce(len(list_filter(requirements, lambda x: contains(lower(x), 'bachelor'))) > 0, false) THEN 1 ELSE 0 END AS requirement_bachelor
FROM h
