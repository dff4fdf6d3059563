WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), s AS (
  SELECT tier, uniqueid, postdate, downloaddate,
    nullif(regexp_replace(roles[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role1, nullif(regexp_replace(roles[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role2, nullif(regexp_replace(roles[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role3,
    nullif(regexp_replace(industries[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry1, nullif(regexp_replace(industries[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry2, nullif(regexp_replace(industries[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry3
  FROM h
), l AS (
  SELECT tier, uniqueid, postdate, downloaddate, 'role' AS kind, role1 AS category FROM s UNION ALL
  SELECT tier, uniqueid, postdate, downloaddate, 'role', role2 FROM s UNION ALL
  SELECT tier, uniqueid, postdate, downloaddate, 'role', role3 FROM s UNION ALL
  SELECT tier, uniqueid, postdate, downloaddate, 'industry', industry1 FROM s UNION ALL
  SELECT tier, uniqueid, postdate, downloaddate, 'industry', industry2 FROM s UNION ALL
  SELECT tier, uniqueid, postdate, downloaddate, 'industry', industry3 FROM s
), v AS (
  SELECT DISTINCT 'role' AS kind, role1 AS category FROM s WHERE role1 IS NOT NULL UNION
  SELECT DISTINCT 'industry', industry1 FROM s WHERE industry1 IS NOT NULL
)
SELECT DISTINCT l.tier, l.uniqueid, l.postdate, l.downloaddate, l.kind, l.category
FROM l JOIN v ON l.kind = v.kind AND l.category = v.category
