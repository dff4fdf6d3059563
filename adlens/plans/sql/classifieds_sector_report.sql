WITH e AS (
  SELECT s.*, i.jobsector, i.i_photo, i.i_featured
  FROM ad_snapshots s LEFT JOIN ad_index i
    ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
), f AS (
  SELECT *,
    CASE WHEN educationlevel IN ('Bachelors Degree', 'Masters Degree', 'PhD') THEN 1 ELSE 0 END AS bachelor_degree,
    CASE WHEN type = 'Full-time' THEN 1 ELSE 0 END AS fulltime,
    CASE WHEN experiencelevel IN ('Management', 'Executive/Director', 'Senior Executive (President, CEO)') THEN 1 ELSE 0 END AS exp_management,
    CASE WHEN experiencelevel = 'Entry level' THEN 1 ELSE 0 END AS exp_entrylevel
  FROM e
  WHERE jobsector IS DISTINCT FROM 'Jobs Wanted' AND employtype IS DISTINCT FROM 'Job Seeker'
)
SELECT jobsector, count(*) AS snapshots,
  avg(pageviews) AS pageviews, avg(compensation) AS compensation, avg(userjoinyear) AS userjoinyear,
  avg(emailavail) AS emailavail, avg(phoneavail) AS phoneavail, avg(i_photo) AS i_photo,
  avg(i_featured) AS i_featured, avg(bachelor_degree) AS bachelor_degree, avg(fulltime) AS fulltime,
  avg(exp_management) AS exp_management, avg(exp_entrylevel) AS exp_entrylevel
FROM f WHERE jobsector IS NOT NULL
GROUP BY jobsector
