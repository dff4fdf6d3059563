WITH t AS (SELECT text, min(english) AS english FROM translations GROUP BY text)
SELECT s.downloaddate, s.uniqueadid, s.postdate,
  CASE WHEN s.description IS NULL THEN NULL
       WHEN t.english IS NOT NULL THEN t.english
       WHEN s.textlanguage = 'EN' THEN s.description END AS english,
  CASE WHEN (CASE WHEN s.description IS NULL THEN NULL
       WHEN t.english IS NOT NULL THEN t.english
       WHEN s.textlanguage = 'EN' THEN s.description END) IS NOT NULL THEN 'EN' ELSE 'AR' END AS tag
FROM ad_snapshots s LEFT JOIN t ON s.description = t.text
