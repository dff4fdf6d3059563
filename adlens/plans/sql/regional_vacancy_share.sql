WITH j AS (
  SELECT downloaddate, region,
    CAST(sum(CASE WHEN sector IS DISTINCT FROM 'Jobs Wanted' THEN totalposts END) AS BIGINT) AS vacancy_ads,
    CAST(sum(CASE WHEN sector = 'Jobs Wanted' THEN totalposts END) AS BIGINT) AS seeker_ads
  FROM sector_counts GROUP BY downloaddate, region
), t AS (
  SELECT downloaddate, region, max(totalregposts) AS region_ads FROM region_counts GROUP BY downloaddate, region
)
SELECT j.downloaddate, j.region, j.vacancy_ads, j.seeker_ads, t.region_ads,
  CAST(j.vacancy_ads AS DOUBLE) / t.region_ads AS vacancy_share
FROM j LEFT JOIN t ON j.downloaddate = t.downloaddate AND j.region = t.region
