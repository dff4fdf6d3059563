WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive),
m AS (SELECT kind, raw_value, arg_max(mapped_value, line_no) AS mapped_value FROM category_map GROUP BY kind, raw_value),
rm AS (SELECT map(list(raw_value), list(mapped_value)) AS mp FROM m WHERE kind = 'role'),
im AS (SELECT map(list(raw_value), list(mapped_value)) AS mp FROM m WHERE kind = 'industry'),
rec AS (
  SELECT tier, uniqueid, postdate, downloaddate, num_applicants, career_level,
    list_transform(roles, lambda x: coalesce(rm.mp[x], x)) AS r,
    list_transform(industries, lambda x: coalesce(im.mp[x], x)) AS i
  FROM h, rm, im
), s AS (
  SELECT *, nullif(regexp_replace(r[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role1, nullif(regexp_replace(r[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role2, nullif(regexp_replace(r[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role3,
    nullif(regexp_replace(i[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry1, nullif(regexp_replace(i[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry2, nullif(regexp_replace(i[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry3
  FROM rec
), vocab AS (
  SELECT DISTINCT 'role' AS kind, role1 AS category FROM s WHERE role1 IS NOT NULL
  UNION SELECT DISTINCT 'industry', industry1 FROM s WHERE industry1 IS NOT NULL
), dl AS (
  SELECT s.tier, s.uniqueid, s.postdate, s.downloaddate,
    v.kind || '_' || regexp_replace(regexp_replace(v.category, '[^0-9A-Za-z]+', '_', 'g'), '^_+|_+$', '', 'g') AS name,
    CASE WHEN v.kind = 'role' AND v.category IN (s.role1, s.role2, s.role3) THEN 1
         WHEN v.kind = 'industry' AND v.category IN (s.industry1, s.industry2, s.industry3) THEN 1 ELSE 0 END AS v
  FROM s, vocab v
), dummies AS (SELECT * FROM (PIVOT (WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive),
m AS (SELECT kind, raw_value, arg_max(mapped_value, line_no) AS mapped_value FROM category_map GROUP BY kind, raw_value),
rm AS (SELECT map(list(raw_value), list(mapped_value)) AS mp FROM m WHERE kind = 'role'),
im AS (SELECT map(list(raw_value), list(mapped_value)) AS mp FROM m WHERE kind = 'industry'),
rec AS (
  SELECT tier, uniqueid, postdate, downloaddate, num_applicants, career_level,
    list_transform(roles, lambda x: coalesce(rm.mp[x], x)) AS r,
    list_transform(industries, lambda x: coalesce(im.mp[x], x)) AS i
  FROM h, rm, im
), s AS (
  SELECT *, nullif(regexp_replace(r[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role1, nullif(regexp_replace(r[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role2, nullif(regexp_replace(r[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS role3,
    nullif(regexp_replace(i[1], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry1, nullif(regexp_replace(i[2], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry2, nullif(regexp_replace(i[3], '^[\s\[\]"'']+|[\s\[\]"'']+$', '', 'g'), '') AS industry3
  FROM rec
), vocab AS (
  SELECT DISTINCT 'role' AS kind, role1 AS category FROM s WHERE role1 IS NOT NULL
  UNION SELECT DISTINCT 'industry', industry1 FROM s WHERE industry1 IS NOT NULL
), dl AS (
  SELECT s.tier, s.uniqueid, s.postdate, s.downloaddate,
    v.kind || '_' || regexp_replace(regexp_replace(v.category, '[^0-9A-Za-z]+', '_', 'g'), '^_+|_+$', '', 'g') AS name,
    CASE WHEN v.kind = 'role' AND v.category IN (s.role1, s.role2, s.role3) THEN 1
         WHEN v.kind = 'industry' AND v.category IN (s.industry1, s.industry2, s.industry3) THEN 1 ELSE 0 END AS v
  FROM s, vocab v
)
SELECT * FROM dl) ON name USING max(v) GROUP BY tier, uniqueid, postdate, downloaddate)),
fl AS (WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT tier, uniqueid, postdate, downloaddate,
  CASE WHEN company IS NOT NULL AND company <> 'NA' AND contains(company, 'Confidential Company') THEN 1 ELSE 0 END AS no_company_identity,
  CASE WHEN job_type IS NOT NULL AND job_type <> 'NA' AND contains(job_type, 'Full Time') THEN 1 ELSE 0 END AS fulltime,
  CASE WHEN job_type IS NOT NULL AND job_type <> 'NA' AND contains(job_type, 'Part Time') THEN 1 ELSE 0 END AS parttime,
  CASE WHEN job_type IS NOT NULL AND job_type <> 'NA' AND contains(job_type, 'Contract') THEN 1 ELSE 0 END AS contract,
  CASE WHEN education_level IS NOT NULL AND education_level <> 'NA' AND NOT contains(education_level, 'Some Schooling at least') THEN 1 ELSE 0 END AS min_bachelors,
  CASE WHEN gender IS NOT NULL AND gender <> 'NA' AND contains(gender, 'Females') THEN 1 ELSE 0 END AS gender_female,
  CASE WHEN gender IS NOT NULL AND gender <> 'NA' AND contains(gender, 'Males') THEN 1 ELSE 0 END AS gender_male,
  CASE WHEN travel_frequency IS NOT NULL AND travel_frequency <> 'NA' THEN 1 ELSE 0 END AS some_travel,
  CASE WHEN coalesce(len(list_filter(languages, lambda x: contains(x, 'English'))) > 0, false) THEN 1 ELSE 0 END AS language_english,
  CASE WHEN coalesce(len(list_filter(languages, lambda x: contains(x, 'Arabic'))) > 0, false) THEN 1 ELSE 0 END AS language_arabic,
  CASE WHEN coalesce(len(list_filter(requirements, lambda x: contains(lower(x), 'bachelor'))) > 0, false) THEN 1 ELSE 0 END AS requirement_bachelor
FROM h),
ex AS (WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), t AS (SELECT *, regexp_replace(experience_needed, '^\s+|\s+$', '', 'g') AS e FROM h)
SELECT tier, uniqueid, postdate, downloaddate,
  CASE WHEN e IS NULL THEN NULL
       WHEN regexp_full_match(e, '([0-9]+) to ([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '^([0-9]+) to', 1) AS INTEGER)
       WHEN regexp_full_match(e, 'More than ([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '([0-9]+)', 1) AS INTEGER)
       WHEN regexp_full_match(e, 'Less than ([0-9]+) years') THEN 0
       WHEN regexp_full_match(e, '([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '([0-9]+)', 1) AS INTEGER)
       ELSE 0 END AS experience_min,
  CASE WHEN e IS NULL THEN NULL
       WHEN regexp_full_match(e, '([0-9]+) to ([0-9]+) years') THEN TRY_CAST(regexp_extract(e, 'to ([0-9]+) years', 1) AS INTEGER)
       WHEN regexp_full_match(e, 'More than ([0-9]+) years') THEN 30
       WHEN regexp_full_match(e, 'Less than ([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '([0-9]+)', 1) AS INTEGER)
       WHEN regexp_full_match(e, '([0-9]+) years') THEN TRY_CAST(regexp_extract(e, '([0-9]+)', 1) AS INTEGER)
       ELSE 30 END AS experience_max
FROM t),
va AS (WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), t AS (SELECT *, regexp_replace(vacancies, '^\s+|\s+$', '', 'g') AS v FROM h)
SELECT tier, uniqueid, postdate, downloaddate,
  CASE WHEN v IS NULL THEN NULL
       WHEN regexp_full_match(v, '[0-9]+ open positions?') THEN TRY_CAST(regexp_extract(v, '^([0-9]+)', 1) AS BIGINT)
       ELSE 1 END AS open_positions
FROM t),
lo AS (WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), a AS (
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
FROM p),
sk AS (WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), clean AS (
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
FROM h a),
dp AS (WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT tier, uniqueid, postdate, downloaddate, CAST(downloaddate - postdate AS INTEGER) AS days_posted FROM h),
rp AS (WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive)
SELECT tier, uniqueid, postdate, downloaddate,
  CAST(coalesce(len(requirements), 0) AS INTEGER) AS requirements_num,
  CASE WHEN len(requirements) > 0 THEN array_to_string(requirements, '>') END AS requirements_text
FROM h)
SELECT s.tier, s.uniqueid, s.postdate, s.downloaddate, s.num_applicants, dp.days_posted,
  fl.no_company_identity, fl.fulltime, fl.parttime, fl.contract, fl.min_bachelors, fl.gender_female, fl.gender_male,
  fl.some_travel, fl.language_english, fl.language_arabic, fl.requirement_bachelor,
  CAST(CASE WHEN s.career_level IN ('Manager', 'Senior Management (e.g. VP, CEO)') THEN 1 ELSE 0 END AS INTEGER) AS career_manager,
  CAST(CASE WHEN s.career_level IN ('Entry Level', 'Student') THEN 1 ELSE 0 END AS INTEGER) AS career_entry,
  ex.experience_min, ex.experience_max, va.open_positions, rp.requirements_num,
  lo.address, lo.place, lo.cairo, lo.giza, lo.alexandria, lo.other_region,
  s.role1, s.role2, s.role3, s.industry1, s.industry2, s.industry3, sk.hard_skills, sk.soft_skills,
  d.* EXCLUDE (tier, uniqueid, postdate, downloaddate)
FROM s
JOIN fl ON s.tier = fl.tier AND s.uniqueid = fl.uniqueid AND s.postdate = fl.postdate AND s.downloaddate = fl.downloaddate JOIN ex ON s.tier = ex.tier AND s.uniqueid = ex.uniqueid AND s.postdate = ex.postdate AND s.downloaddate = ex.downloaddate JOIN va ON s.tier = va.tier AND s.uniqueid = va.uniqueid AND s.postdate = va.postdate AND s.downloaddate = va.downloaddate JOIN lo ON s.tier = lo.tier AND s.uniqueid = lo.uniqueid AND s.postdate = lo.postdate AND s.downloaddate = lo.downloaddate
JOIN sk ON s.tier = sk.tier AND s.uniqueid = sk.uniqueid AND s.postdate = sk.postdate AND s.downloaddate = sk.downloaddate JOIN dp ON s.tier = dp.tier AND s.uniqueid = dp.uniqueid AND s.postdate = dp.postdate AND s.downloaddate = dp.downloaddate JOIN rp ON s.tier = rp.tier AND s.uniqueid = rp.uniqueid AND s.postdate = rp.postdate AND s.downloaddate = rp.downloaddate
JOIN dummies d ON s.tier = d.tier AND s.uniqueid = d.uniqueid AND s.postdate = d.postdate AND s.downloaddate = d.downloaddate
