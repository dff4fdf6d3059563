WITH latest AS (
  SELECT * FROM ad_snapshots WHERE adstatus <> 'NOT FOUND'
  QUALIFY row_number() OVER (PARTITION BY uniqueadid, postdate ORDER BY downloaddate DESC) = 1
), p AS (
  SELECT l.uniqueadid, l.postdate, i.region, coalesce(i.jobsector = 'Jobs Wanted', false) OR coalesce(l.employtype = 'Job Seeker', false) AS seeks,
    list_distinct(regexp_extract_all(lower(concat_ws(' ', l.title, l.description)), '\p{L}{3,}')) AS words
  FROM latest l JOIN ad_index i ON l.uniqueadid = i.uniqueadid AND l.postdate = i.postdate
  WHERE l.adstatus = 'OPEN' AND i.region IS NOT NULL
), w AS (
  SELECT uniqueadid, postdate, region, seeks, unnest(words) AS word FROM p
), idf AS (
  SELECT word, ln((SELECT count(*) FROM p) / count(*)) AS weight FROM w GROUP BY word
), v AS (
  SELECT w.*, weight, sqrt(sum(weight * weight) OVER (PARTITION BY uniqueadid, postdate)) AS length FROM w JOIN idf USING (word)
), scores AS (
  SELECT a.uniqueadid AS seeker_id, a.postdate AS seeker_postdate, b.uniqueadid AS vacancy_id, b.postdate AS vacancy_postdate,
    round(sum(a.weight * b.weight) / any_value(a.length * b.length), 9) AS score
  FROM v a JOIN v b ON a.region = b.region AND a.word = b.word AND a.seeks AND NOT b.seeks AND a.weight > 0
  GROUP BY ALL
)
SELECT seeker_id, seeker_postdate, vacancy_id, vacancy_postdate, score,
  CAST(row_number() OVER (PARTITION BY seeker_id, seeker_postdate ORDER BY score DESC, vacancy_postdate DESC, vacancy_id) AS INTEGER) AS rank
FROM scores WHERE score > 0 QUALIFY rank <= 10
