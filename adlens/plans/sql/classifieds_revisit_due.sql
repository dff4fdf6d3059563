SELECT i.uniqueadid, i.postdate, i.urllinkshort, CAST(DATE '2017-12-31' - i.postdate AS INTEGER) AS age_days
FROM ad_index i
WHERE (DATE '2017-12-31' - i.postdate) BETWEEN 0 AND 98 AND (DATE '2017-12-31' - i.postdate) % 7 = 0
  AND NOT EXISTS (SELECT 1 FROM ad_snapshots s WHERE s.uniqueadid = i.uniqueadid
                  AND (s.adstatus = 'CLOSED' OR s.postdate <= DATE '2017-12-31' - INTERVAL 93 DAY))
