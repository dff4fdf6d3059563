WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), clean AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, requirements,
    CASE WHEN requirements IS NULL THEN NULL
         ELSE array_to_string(list_filter(list_transform(requirements, lambda r: regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(r), '^\s+|\s+$', '', 'g'), '^b[''"]', ''), '[0-9]', '', 'g'), '\s+', ' ', 'g'), '["''\-()\[\];.]', '', 'g') || ' ', ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g'), ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g')) || ' ', ' leaders ', ' leadership ', 'g'), ' leaders ', ' leadership ', 'g')) || ' ', ' ms ', ' microsoft ', 'g'), ' ms ', ' microsoft ', 'g')) || ' ', ' good looking ', ' good-looking ', 'g'), ' good looking ', ' good-looking ', 'g')) || ' ', ' hard working ', ' hard-working ', 'g'), ' hard working ', ' hard-working ', 'g')) || ' ', ' attention to detail ', ' attention-to-detail ', 'g'), ' attention to detail ', ' attention-to-detail ', 'g')), '\\', '', 'g'), '^\s+|\s+$', '', 'g')), lambda s: s <> ''), ' ') END AS requirements_clean
  FROM h
), stop AS (SELECT list(word) AS w FROM (SELECT word FROM word_tags WHERE tag = 'STOP' UNION SELECT unnest(['ability', 'able', 'attention', 'background', 'candidate', 'command', 'degree', 'excellent', 'experience', 'familiar', 'field', 'good', 'including', 'knowledge', 'least', 'minimum', 'must', 'plus', 'preferred', 'presentable', 'related', 'relevant', 'required', 'skill', 'skills', 'solid', 'strong', 'time', 'understanding', 'user', 'using', 'work', 'working', 'year', 'years']))), tok AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, CASE WHEN requirements_clean IS NULL THEN NULL
    ELSE list_filter(string_split(requirements_clean, ' '), lambda t: length(t) >= 4 AND NOT list_contains(stop.w, t)) END AS tokens
  FROM clean, stop
), u AS (
  SELECT tier, uniqueid, postdate, downloaddate, unnest(tokens) AS term, unnest(generate_series(0, len(tokens) - 1)) AS pos FROM tok WHERE len(tokens) > 0
), terms AS (
  SELECT tier, uniqueid, postdate, downloaddate, term, count(*) AS n, CAST(min(pos) AS INTEGER) AS first_pos FROM u GROUP BY tier, uniqueid, postdate, downloaddate, term
), topt AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tier, uniqueid, postdate, downloaddate ORDER BY n DESC, first_pos) AS INTEGER) AS rank FROM terms
  QUALIFY rank <= 30
), nonnoun AS (SELECT word FROM word_tags WHERE tag NOT IN ('NN', 'NNS', 'NNP', 'NNPS')),
nouns AS (SELECT * FROM topt WHERE term NOT IN (SELECT word FROM nonnoun)), b AS (
  SELECT tier, uniqueid, postdate, downloaddate, tokens, unnest(generate_series(1, len(tokens) - 1)) AS i FROM tok WHERE len(tokens) > 1
), bigrams AS (
  SELECT tier, uniqueid, postdate, downloaddate, tokens[i] AS w1, tokens[i + 1] AS w2, count(*) AS n, CAST(min(i - 1) AS INTEGER) AS first_pos
  FROM b GROUP BY tier, uniqueid, postdate, downloaddate, w1, w2
), topb AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tier, uniqueid, postdate, downloaddate ORDER BY n DESC, first_pos) AS INTEGER) AS rank FROM bigrams
  QUALIFY rank <= 30
), nbig AS (
  SELECT p.* FROM topb p
  WHERE EXISTS (SELECT 1 FROM nouns x WHERE x.tier = p.tier AND x.uniqueid = p.uniqueid AND x.postdate = p.postdate
                  AND x.downloaddate = p.downloaddate AND x.term = p.w1)
     OR (p.w1 <> p.w2 AND EXISTS (SELECT 1 FROM nouns x WHERE x.tier = p.tier AND x.uniqueid = p.uniqueid
                  AND x.postdate = p.postdate AND x.downloaddate = p.downloaddate AND x.term = p.w2))
)
SELECT a.tier, a.uniqueid, a.postdate, a.downloaddate,
  CAST((SELECT count(*) FROM nouns x WHERE a.tier = x.tier AND a.uniqueid = x.uniqueid AND a.postdate = x.postdate AND a.downloaddate = x.downloaddate AND x.term IN ('computer', 'engineering', 'excel', 'language', 'science', 'software', 'degree', 'experience', 'knowledge'))
     + (SELECT count(*) FROM nbig y WHERE a.tier = y.tier AND a.uniqueid = y.uniqueid AND a.postdate = y.postdate AND a.downloaddate = y.downloaddate AND y.w1 = 'microsoft' AND y.w2 = 'office') AS INTEGER) AS hard_skills,
  CAST((SELECT count(*) FROM nouns x WHERE a.tier = x.tier AND a.uniqueid = x.uniqueid AND a.postdate = x.postdate AND a.downloaddate = x.downloaddate AND x.term IN ('communication', 'interpersonal', 'leadership', 'negotiation', 'presentation', 'team'))
     + (SELECT count(*) FROM nbig y WHERE a.tier = y.tier AND a.uniqueid = y.uniqueid AND a.postdate = y.postdate AND a.downloaddate = y.downloaddate AND ((y.w1 = 'problem' AND y.w2 = 'solving') OR (y.w1 = 'attention' AND y.w2 = 'detail')
          OR (y.w1 = 'time' AND y.w2 = 'management') OR (y.w1 = 'work' AND y.w2 = 'pressure'))) AS INTEGER) AS soft_skills
FROM h a
