WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), m AS (SELECT kind, raw_value, arg_max(mapped_value, line_no) AS mapped_value FROM category_map GROUP BY kind, raw_value),
rm AS (SELECT map(list(raw_value), list(mapped_value)) AS mp FROM m WHERE kind = 'role'),
im AS (SELECT map(list(raw_value), list(mapped_value)) AS mp FROM m WHERE kind = 'industry')
SELECT tier, uniqueid, postdate, downloaddate,
  list_transform(roles, lambda x: coalesce(rm.mp[x], x)) AS roles_mapped,
  list_transform(industries, lambda x: coalesce(im.mp[x], x)) AS industries_mapped
FROM h, rm, im
