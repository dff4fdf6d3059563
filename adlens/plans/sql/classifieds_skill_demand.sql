WITH stop AS (SELECT list(word) AS w FROM (SELECT word FROM word_tags WHERE tag = 'STOP' UNION SELECT unnest(['ability', 'able', 'attention', 'background', 'candidate', 'command', 'degree', 'excellent', 'experience', 'familiar', 'field', 'good', 'including', 'knowledge', 'least', 'minimum', 'must', 'plus', 'preferred', 'presentable', 'related', 'relevant', 'required', 'skill', 'skills', 'solid', 'strong', 'time', 'understanding', 'user', 'using', 'work', 'working', 'year', 'years']))), tr AS (
  SELECT text, min(english) AS english FROM translations GROUP BY text
), rows AS (
  SELECT s.uniqueadid, s.postdate, s.downloaddate, i.jobsector,
    CASE WHEN s.description IS NOT NULL THEN coalesce(tr.english, CASE WHEN s.textlanguage = 'EN' THEN s.description END) END AS english
  FROM ad_snapshots s JOIN ad_index i ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate LEFT JOIN tr ON tr.text = s.description
  WHERE i.jobsector <> 'Jobs Wanted' AND s.employtype IS DISTINCT FROM 'Job Seeker'
), ads AS (
  SELECT uniqueadid, postdate, jobsector, arg_max(english, {'d': downloaddate, 'e': english}) AS english
  FROM rows WHERE english IS NOT NULL GROUP BY uniqueadid, postdate, jobsector
), words AS (
  SELECT DISTINCT uniqueadid, postdate, jobsector, unnest(regexp_split_to_array(lower(english), '[^a-z]+')) AS term FROM ads
), terms AS (
  SELECT jobsector, term, count(*) AS n FROM words, stop WHERE length(term) >= 4 AND NOT list_contains(stop.w, term) GROUP BY jobsector, term
), sectors AS (
  SELECT jobsector, count(*) AS ads FROM ads GROUP BY jobsector
)
SELECT t.jobsector, t.term, s.ads, t.n AS ads_with_term, t.n / s.ads AS share,
  (t.n / s.ads) / (sum(t.n) OVER (PARTITION BY t.term) / (SELECT sum(ads) FROM sectors)) AS lift
FROM terms t JOIN sectors s USING (jobsector)
