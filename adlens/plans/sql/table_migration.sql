SELECT downloaddate, uniqueadid, postdate, adstatus, compensation, CAST(NULL AS VARCHAR) AS region,
       CAST(NULL AS VARCHAR) AS jobsector
FROM ad_snapshots
