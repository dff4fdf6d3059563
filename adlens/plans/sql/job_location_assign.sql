WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), a AS (
  SELECT *, CASE WHEN location IS NULL THEN NULL
    WHEN contains(regexp_replace(location, '^[\s"]+|[\s"]+$', '', 'g'), 'Egypt') THEN regexp_replace(location, '^[\s"]+|[\s"]+$', '', 'g')
    ELSE regexp_replace(location, '^[\s"]+|[\s"]+$', '', 'g') || ', Egypt' END AS address
  FROM h
), p AS (
  SELECT *, CASE WHEN address IS NULL THEN NULL
    WHEN contains(address, 'Qalubia') THEN 'Qalubia'
    WHEN contains(address, 'Sharqia') THEN 'Sharqia'
    WHEN contains(address, 'Port Said') THEN 'Port Said'
    WHEN contains(address, 'Monufya') THEN 'Monufya'
    WHEN contains(address, 'Matruh') THEN 'Matruh'
    WHEN contains(address, 'Kafr Alsheikh') THEN 'Kafr Alsheikh'
    WHEN contains(address, 'Ismailia') THEN 'Ismailia'
    WHEN contains(address, 'Giza') THEN 'Giza'
    WHEN contains(address, 'Gharbia') THEN 'Gharbia'
    WHEN contains(address, 'Cairo') THEN 'Cairo'
    WHEN contains(address, 'Assuit') THEN 'Assuit'
    WHEN contains(address, 'Alexandria') THEN 'Alexandria'
    ELSE 'Other' END AS place
  FROM a
)
SELECT tier, uniqueid, postdate, downloaddate, address, place,
  CASE WHEN place = 'Cairo' THEN 1 ELSE 0 END AS cairo,
  CASE WHEN place = 'Giza' THEN 1 ELSE 0 END AS giza,
  CASE WHEN place = 'Alexandria' THEN 1 ELSE 0 END AS alexandria,
  CASE WHEN place IS NOT NULL AND place NOT IN ('Cairo', 'Giza', 'Alexandria') THEN 1 ELSE 0 END AS other_region
FROM p
