SELECT uniqueid, postdate, urls, CAST(DATE '2017-12-17' - postdate AS INTEGER) AS age_days
FROM job_index
WHERE (DATE '2017-12-17' - postdate) BETWEEN 0 AND 49 AND (DATE '2017-12-17' - postdate) % 7 = 0
