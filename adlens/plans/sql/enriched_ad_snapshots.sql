SELECT s.downloaddate, s.uniqueadid, s.postdate, s.adstatus, i.region, i.subregion, i.jobsector,
       i.i_photo, i.i_featured, i.uniqueadid IS NOT NULL AS matched
FROM ad_snapshots s LEFT JOIN ad_index i
  ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
