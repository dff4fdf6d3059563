SELECT CAST(coalesce(max(postdate), DATE '2018-01-01' - INTERVAL 29 DAY) AS DATE) AS watermark,
       max(postdate) IS NULL AS is_default
FROM job_index
