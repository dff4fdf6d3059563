SELECT 'region_counts' AS table_name, 8 AS n_columns, (SELECT count(*) FROM region_counts) AS rows
UNION ALL SELECT 'sector_counts', 9, (SELECT count(*) FROM sector_counts)
UNION ALL SELECT 'ad_index', 10, (SELECT count(*) FROM ad_index)
UNION ALL SELECT 'ad_snapshots', 21, (SELECT count(*) FROM ad_snapshots)
UNION ALL SELECT 'job_index', 4, (SELECT count(*) FROM job_index)
UNION ALL SELECT 'job_snapshots', 27, (SELECT count(*) FROM job_snapshots)
UNION ALL SELECT 'job_archive', 27, (SELECT count(*) FROM job_archive)
