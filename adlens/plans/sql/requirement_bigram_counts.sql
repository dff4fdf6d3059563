WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), clean AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, requirements,
    CASE WHEN requirements IS NULL THEN NULL
         ELSE array_to_string(list_filter(list_transform(requirements, lambda r: regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(r), '^\s+|\s+$', '', 'g'), '^b[''"]', ''), '[0-9]', '', 'g'), '\s+', ' ', 'g'), '["''\-()\[\];.]', '', 'g') || ' ', ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g'), ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g')) || ' ', ' leaders ', ' leadership ', 'g'), ' leaders ', ' leadership ', 'g')) || ' ', ' ms ', ' microsoft ', 'g'), ' ms ', ' microsoft ', 'g')) || ' ', ' good looking ', ' good-looking ', 'g'), ' good looking ', ' good-looking ', 'g')) || ' ', ' hard working ', ' hard-working ', 'g'), ' hard working ', ' hard-working ', 'g')) || ' ', ' attention to detail ', ' attention-to-detail ', 'g'), ' attention to detail ', ' attention-to-detail ', 'g')), '\\', '', 'g'), '^\s+|\s+$', '', 'g')), lambda s: s <> ''), ' ') END AS requirements_clean
  FROM h
), stop AS (SELECT list(word) AS w FROM (SELECT word FROM word_tags WHERE tag = 'STOP' UNION SELECT unnest(['ability', 'able', 'attention', 'background', 'candidate', 'command', 'degree', 'excellent', 'experience', 'familiar', 'field', 'good', 'including', 'knowledge', 'least', 'minimum', 'must', 'plus', 'preferred', 'presentable', 'related', 'relevant', 'required', 'skill', 'skills', 'solid', 'strong', 'time', 'understanding', 'user', 'using', 'work', 'working', 'year', 'years']))), tok AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, CASE WHEN requirements_clean IS NULL THEN NULL
    ELSE list_filter(string_split(requirements_clean, ' '), lambda t: length(t) >= 4 AND NOT list_contains(stop.w, t)) END AS tokens
  FROM clean, stop
), b AS (
  SELECT tier, uniqueid, postdate, downloaddate, tokens, unnest(generate_series(1, len(tokens) - 1)) AS i FROM tok WHERE len(tokens) > 1
), bigrams AS (
  SELECT tier, uniqueid, postdate, downloaddate, tokens[i] AS w1, tokens[i + 1] AS w2, count(*) AS n, CAST(min(i - 1) AS INTEGER) AS first_pos
  FROM b GROUP BY tier, uniqueid, postdate, downloaddate, w1, w2
)
SELECT tier, uniqueid, postdate, downloaddate, w1, w2, n, first_pos FROM bigrams
