SELECT description AS text, count(*) AS n_snapshots, count(DISTINCT uniqueadid) AS n_ads
FROM ad_snapshots s
WHERE textlanguage = 'AR' AND description IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM translations t WHERE t.text = s.description)
GROUP BY description
