WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), clean AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, requirements,
    CASE WHEN requirements IS NULL THEN NULL
         ELSE array_to_string(list_filter(list_transform(requirements, lambda r: regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(r), '^\s+|\s+$', '', 'g'), '^b[''"]', ''), '[0-9]', '', 'g'), '\s+', ' ', 'g'), '["''\-()\[\];.]', '', 'g') || ' ', ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g'), ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g')) || ' ', ' leaders ', ' leadership ', 'g'), ' leaders ', ' leadership ', 'g')) || ' ', ' ms ', ' microsoft ', 'g'), ' ms ', ' microsoft ', 'g')) || ' ', ' good looking ', ' good-looking ', 'g'), ' good looking ', ' good-looking ', 'g')) || ' ', ' hard working ', ' hard-working ', 'g'), ' hard working ', ' hard-working ', 'g')) || ' ', ' attention to detail ', ' attention-to-detail ', 'g'), ' attention to detail ', ' attention-to-detail ', 'g')), '\\', '', 'g'), '^\s+|\s+$', '', 'g')), lambda s: s <> ''), ' ') END AS requirements_clean
  FROM h
), stop AS (SELECT list(word) AS w FROM (SELECT word FROM word_tags WHERE tag = 'STOP' UNION SELECT unnest(['ability', 'able', 'attention', 'background', 'candidate', 'command', 'degree', 'excellent', 'experience', 'familiar', 'field', 'good', 'including', 'knowledge', 'least', 'minimum', 'must', 'plus', 'preferred', 'presentable', 'related', 'relevant', 'required', 'skill', 'skills', 'solid', 'strong', 'time', 'understanding', 'user', 'using', 'work', 'working', 'year', 'years']))), tok AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, CASE WHEN requirements_clean IS NULL THEN NULL
    ELSE list_filter(string_split(requirements_clean, ' '), lambda t: length(t) >= 4 AND NOT list_contains(stop.w, t)) END AS tokens
  FROM clean, stop
),
s AS (SELECT tier, uniqueid, postdate, downloaddate, tokens, nullif(regexp_replace(roles[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role1, nullif(regexp_replace(roles[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role2, nullif(regexp_replace(roles[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role3 FROM tok),
vocab AS (SELECT DISTINCT role1 AS role FROM s WHERE role1 IS NOT NULL),
m AS (
  SELECT DISTINCT v.role, s.tier, s.uniqueid, s.postdate, s.downloaddate
  FROM s JOIN vocab v ON v.role IN (s.role1, s.role2, s.role3)
),
mt AS (
  SELECT m.*, s.tokens FROM m JOIN s ON m.tier = s.tier AND m.uniqueid = s.uniqueid
   AND m.postdate = s.postdate AND m.downloaddate = s.downloaddate
),
u AS (
  SELECT role, tier, uniqueid, postdate, downloaddate, unnest(tokens) AS term,
         unnest(generate_series(0, len(tokens) - 1)) AS pos
  FROM mt WHERE len(tokens) > 0
),
c AS (SELECT role, term, count(*) AS n FROM u GROUP BY role, term),
f AS (
  SELECT role, term, row_number() OVER (PARTITION BY role ORDER BY uniqueid, postdate, downloaddate, tier, pos) AS o
  FROM (SELECT *, row_number() OVER (PARTITION BY role, term ORDER BY uniqueid, postdate, downloaddate, tier, pos) AS k FROM u)
  WHERE k = 1
),
rt AS (
  SELECT c.role, c.term, c.n, CAST(row_number() OVER (PARTITION BY c.role ORDER BY c.n DESC, f.o) AS INTEGER) AS rank
  FROM c JOIN f ON c.role = f.role AND c.term = f.term
  QUALIFY rank <= 30
),
nonnoun AS (SELECT word FROM word_tags WHERE tag NOT IN ('NN', 'NNS', 'NNP', 'NNPS')),
nouns AS (SELECT * FROM rt WHERE term NOT IN (SELECT word FROM nonnoun)),
b AS (
  SELECT role, tier, uniqueid, postdate, downloaddate, tokens, unnest(generate_series(1, len(tokens) - 1)) AS i
  FROM mt WHERE len(tokens) > 1
),
bp AS (SELECT role, tier, uniqueid, postdate, downloaddate, tokens[i] AS w1, tokens[i + 1] AS w2, i - 1 AS pos FROM b),
bc AS (SELECT role, w1, w2, count(*) AS n FROM bp GROUP BY role, w1, w2),
bf AS (
  SELECT role, w1, w2, row_number() OVER (PARTITION BY role ORDER BY uniqueid, postdate, downloaddate, tier, pos) AS o
  FROM (SELECT *, row_number() OVER (PARTITION BY role, w1, w2 ORDER BY uniqueid, postdate, downloaddate, tier, pos) AS k FROM bp)
  WHERE k = 1
),
rb AS (
  SELECT bc.role, bc.w1, bc.w2, bc.n, CAST(row_number() OVER (PARTITION BY bc.role ORDER BY bc.n DESC, bf.o) AS INTEGER) AS rank
  FROM bc JOIN bf ON bc.role = bf.role AND bc.w1 = bf.w1 AND bc.w2 = bf.w2
  QUALIFY rank <= 30
)
SELECT role, 'noun' AS kind, term AS w1, CAST(NULL AS VARCHAR) AS w2, n, rank FROM nouns
UNION ALL
SELECT p.role, 'bigram', p.w1, p.w2, p.n, p.rank FROM rb p
WHERE EXISTS (SELECT 1 FROM nouns x WHERE x.role = p.role AND x.term = p.w1)
   OR (p.w1 <> p.w2 AND EXISTS (SELECT 1 FROM nouns x WHERE x.role = p.role AND x.term = p.w2))
