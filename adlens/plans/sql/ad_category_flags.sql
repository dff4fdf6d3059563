SELECT downloaddate, uniqueadid, postdate,
  CASE WHEN educationlevel IN ('Bachelors Degree', 'Masters Degree', 'PhD') THEN 1 ELSE 0 END AS bachelor_degree,
  CASE WHEN type = 'Full-time' THEN 1 ELSE 0 END AS fulltime,
  CASE WHEN experiencelevel IN ('Management', 'Executive/Director', 'Senior Executive (President, CEO)') THEN 1 ELSE 0 END AS exp_management,
  CASE WHEN experiencelevel = 'Entry level' THEN 1 ELSE 0 END AS exp_entrylevel
FROM ad_snapshots
