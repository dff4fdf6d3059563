SELECT 'region_counts' AS table_name, 'rows' AS statistic, (SELECT count(*) FROM region_counts) AS value
UNION ALL
SELECT 'region_counts', 'dates', (SELECT count(*) FROM (SELECT DISTINCT downloaddate FROM region_counts))
UNION ALL
SELECT 'region_counts', 'subregions', (SELECT count(*) FROM (SELECT DISTINCT region, subregion FROM region_counts))
UNION ALL
SELECT 'sector_counts' AS table_name, 'rows' AS statistic, (SELECT count(*) FROM sector_counts) AS value
UNION ALL
SELECT 'sector_counts', 'dates', (SELECT count(*) FROM (SELECT DISTINCT downloaddate FROM sector_counts))
UNION ALL
SELECT 'sector_counts', 'sectors', (SELECT count(*) FROM (SELECT DISTINCT sector FROM sector_counts))
UNION ALL
SELECT 'sector_counts', 'groups', (SELECT count(*) FROM (SELECT DISTINCT region, subregion, sector FROM sector_counts))
UNION ALL
SELECT 'ad_index' AS table_name, 'rows' AS statistic, (SELECT count(*) FROM ad_index) AS value
UNION ALL
SELECT 'ad_index', 'ads', (SELECT count(*) FROM (SELECT DISTINCT uniqueadid FROM ad_index))
UNION ALL
SELECT 'ad_index', 'region_sectors', (SELECT count(*) FROM (SELECT DISTINCT region, subregion, jobsector FROM ad_index))
UNION ALL
SELECT 'ad_snapshots' AS table_name, 'rows' AS statistic, (SELECT count(*) FROM ad_snapshots) AS value
UNION ALL
SELECT 'ad_snapshots', 'ads', (SELECT count(*) FROM (SELECT DISTINCT uniqueadid FROM ad_snapshots))
UNION ALL
SELECT 'ad_snapshots', 'dates', (SELECT count(*) FROM (SELECT DISTINCT downloaddate FROM ad_snapshots))
UNION ALL
SELECT 'job_index' AS table_name, 'rows' AS statistic, (SELECT count(*) FROM job_index) AS value
UNION ALL
SELECT 'job_index', 'ads', (SELECT count(*) FROM (SELECT DISTINCT uniqueid FROM job_index))
UNION ALL
SELECT 'job_snapshots' AS table_name, 'rows' AS statistic, (SELECT count(*) FROM job_snapshots) AS value
UNION ALL
SELECT 'job_snapshots', 'ads', (SELECT count(*) FROM (SELECT DISTINCT uniqueid FROM job_snapshots))
UNION ALL
SELECT 'job_snapshots', 'dates', (SELECT count(*) FROM (SELECT DISTINCT downloaddate FROM job_snapshots))
UNION ALL
SELECT 'job_archive' AS table_name, 'rows' AS statistic, (SELECT count(*) FROM job_archive) AS value
UNION ALL
SELECT 'job_archive', 'ads', (SELECT count(*) FROM (SELECT DISTINCT uniqueid FROM job_archive))
UNION ALL
SELECT 'job_archive', 'dates', (SELECT count(*) FROM (SELECT DISTINCT downloaddate FROM job_archive))
