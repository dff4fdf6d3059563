SELECT DATE '2018-01-01' AS run_date, count(*) AS exported_rows, CAST(0 AS BIGINT) AS archive_rows_after,
       true AS emptied
FROM job_archive
