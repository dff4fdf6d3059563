WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT tier, uniqueid, postdate, downloaddate,
  nullif(regexp_replace(roles[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role1, nullif(regexp_replace(roles[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role2, nullif(regexp_replace(roles[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role3,
  nullif(regexp_replace(industries[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry1, nullif(regexp_replace(industries[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry2, nullif(regexp_replace(industries[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry3
FROM h
