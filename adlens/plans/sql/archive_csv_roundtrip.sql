SELECT uniqueid, postdate, downloaddate, nullif(stat, 'NA') AS stat, nullif(company, 'NA') AS company,
  nullif(location, 'NA') AS location, num_applicants, nullif(gender, 'NA') AS gender,
  CASE WHEN salary IS NULL OR array_to_string(salary, '>') = 'NA' THEN NULL WHEN array_to_string(salary, '>') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(array_to_string(salary, '>'), '>') END AS salary,
  CASE WHEN requirements IS NULL OR array_to_string(requirements, '>') = 'NA' THEN NULL WHEN array_to_string(requirements, '>') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(array_to_string(requirements, '>'), '>') END AS requirements
FROM job_archive
