SELECT uniqueadid, postdate, count(*) AS snapshots, min(downloaddate) AS first_seen, max(downloaddate) AS last_seen,
  CAST(max(downloaddate) - postdate AS INTEGER) AS days_observed,
  bool_or(coalesce(adstatus = 'CLOSED', false)) AS ever_closed,
  arg_max(adstatus, downloaddate) AS last_status, max(pageviews) AS max_pageviews
FROM ad_snapshots GROUP BY uniqueadid, postdate
