SELECT DISTINCT region, freg, subregion, fsubreg,
  'https://ads.example/en/jobs-services/' || fsubreg || '/' AS jobs_url
FROM region_counts WHERE downloaddate >= DATE '2017-12-31' - INTERVAL 2 DAY
