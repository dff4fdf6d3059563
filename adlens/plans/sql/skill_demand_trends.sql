WITH h AS (
  SELECT * FROM (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
  WHERE requirements IS NOT NULL QUALIFY row_number() OVER (PARTITION BY uniqueid, postdate ORDER BY downloaddate DESC, tier) = 1
), clean AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, requirements,
    CASE WHEN requirements IS NULL THEN NULL
         ELSE array_to_string(list_filter(list_transform(requirements, lambda r: regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(r), '^\s+|\s+$', '', 'g'), '^b[''"]', ''), '[0-9]', '', 'g'), '\s+', ' ', 'g'), '["''\-()\[\];.]', '', 'g') || ' ', ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g'), ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g')) || ' ', ' leaders ', ' leadership ', 'g'), ' leaders ', ' leadership ', 'g')) || ' ', ' ms ', ' microsoft ', 'g'), ' ms ', ' microsoft ', 'g')) || ' ', ' good looking ', ' good-looking ', 'g'), ' good looking ', ' good-looking ', 'g')) || ' ', ' hard working ', ' hard-working ', 'g'), ' hard working ', ' hard-working ', 'g')) || ' ', ' attention to detail ', ' attention-to-detail ', 'g'), ' attention to detail ', ' attention-to-detail ', 'g')), '\\', '', 'g'), '^\s+|\s+$', '', 'g')), lambda s: s <> ''), ' ') END AS requirements_clean
  FROM h
), stop AS (SELECT list(word) AS w FROM (SELECT word FROM word_tags WHERE tag = 'STOP' UNION SELECT unnest(['ability', 'able', 'attention', 'background', 'candidate', 'command', 'degree', 'excellent', 'experience', 'familiar', 'field', 'good', 'including', 'knowledge', 'least', 'minimum', 'must', 'plus', 'preferred', 'presentable', 'related', 'relevant', 'required', 'skill', 'skills', 'solid', 'strong', 'time', 'understanding', 'user', 'using', 'work', 'working', 'year', 'years']))), tok AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, CASE WHEN requirements_clean IS NULL THEN NULL
    ELSE list_filter(string_split(requirements_clean, ' '), lambda t: length(t) >= 4 AND NOT list_contains(stop.w, t)) END AS tokens
  FROM clean, stop
), m AS (SELECT kind, raw_value, arg_max(mapped_value, line_no) AS mapped_value FROM category_map GROUP BY kind, raw_value),
rm AS (SELECT map(list(raw_value), list(mapped_value)) AS mp FROM m WHERE kind = 'role'
), ads AS (
  SELECT uniqueid, postdate, CAST(date_trunc('month', postdate) AS DATE) AS month, tokens,
    list_distinct(list_filter(list_transform(roles[1:3], lambda x: nullif(regexp_replace(coalesce(rm.mp[x], x), '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '')), lambda x: x IS NOT NULL)) AS roles
  FROM tok, rm
), member AS (
  SELECT uniqueid, postdate, month, tokens, unnest(roles) AS role FROM ads
), groups AS (
  SELECT month, role, count(*) AS ads FROM member GROUP BY month, role
), terms AS (
  SELECT month, role, term, count(*) AS ads_with_term
  FROM (SELECT DISTINCT uniqueid, postdate, month, role, unnest(tokens) AS term FROM member)
  WHERE NOT EXISTS (SELECT 1 FROM word_tags w WHERE w.word = term AND w.tag NOT IN ('NN', 'NNS', 'NNP', 'NNPS'))
  GROUP BY month, role, term
)
SELECT t.month, t.role, t.term, g.ads, t.ads_with_term, t.ads_with_term / g.ads AS share,
  CASE WHEN pg.ads IS NOT NULL THEN t.ads_with_term / g.ads - coalesce(pt.ads_with_term, 0) / pg.ads END AS change
FROM terms t JOIN groups g USING (month, role)
LEFT JOIN groups pg ON pg.role = t.role AND pg.month = t.month - INTERVAL 1 MONTH
LEFT JOIN terms pt ON pt.role = t.role AND pt.term = t.term AND pt.month = t.month - INTERVAL 1 MONTH
