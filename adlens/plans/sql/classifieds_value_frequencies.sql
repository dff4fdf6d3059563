WITH e AS (
  SELECT s.*, i.region, i.subregion, i.jobsector
  FROM ad_snapshots s LEFT JOIN ad_index i
    ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
), l AS (
  SELECT 'region' AS column_name, region AS value FROM e UNION ALL
  SELECT 'subregion', subregion FROM e UNION ALL
  SELECT 'jobsector', jobsector FROM e UNION ALL
  SELECT 'experiencelevel', experiencelevel FROM e UNION ALL
  SELECT 'educationlevel', educationlevel FROM e UNION ALL
  SELECT 'type', type FROM e UNION ALL
  SELECT 'employtype', employtype FROM e UNION ALL
  SELECT 'adstatus', adstatus FROM e UNION ALL
  SELECT 'textlanguage', textlanguage FROM e
), c AS (
  SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, value, n,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C" ASC) AS INTEGER) AS rank
FROM c
