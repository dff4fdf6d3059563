WITH g AS (SELECT DISTINCT region, subregion, sector FROM sector_counts),
w AS (
  SELECT i.region, i.subregion, i.jobsector AS sector, max(s.downloaddate) AS wm
  FROM ad_index i JOIN ad_snapshots s ON s.uniqueadid = i.uniqueadid
  GROUP BY 1, 2, 3
)
SELECT g.region, g.subregion, g.sector, coalesce(w.wm, DATE '2017-12-02') AS watermark,
       w.wm IS NOT NULL AS has_history
FROM g LEFT JOIN w ON g.region = w.region AND g.subregion = w.subregion AND g.sector = w.sector
