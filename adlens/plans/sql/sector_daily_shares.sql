WITH d AS (
  SELECT downloaddate, sector, CAST(sum(totalposts) AS BIGINT) AS total, count(*) AS subregions
  FROM sector_counts GROUP BY downloaddate, sector
)
SELECT downloaddate, sector, subregions, total, total / sum(total) OVER (PARTITION BY downloaddate) AS share FROM d
