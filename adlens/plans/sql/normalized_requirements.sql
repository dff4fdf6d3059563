WITH h AS (SELECT 'live' AS tier, * FROM job_snapshots UNION ALL SELECT 'archive' AS tier, * FROM job_archive), clean AS (
  SELECT tier, uniqueid, postdate, downloaddate, roles, requirements,
    CASE WHEN requirements IS NULL THEN NULL
         ELSE array_to_string(list_filter(list_transform(requirements, lambda r: regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || trim(regexp_replace(regexp_replace(' ' || regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(r), '^\s+|\s+$', '', 'g'), '^b[''"]', ''), '[0-9]', '', 'g'), '\s+', ' ', 'g'), '["''\-()\[\];.]', '', 'g') || ' ', ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g'), ' (bs/ba|university|bachelors|masters) ', ' bachelor ', 'g')) || ' ', ' leaders ', ' leadership ', 'g'), ' leaders ', ' leadership ', 'g')) || ' ', ' ms ', ' microsoft ', 'g'), ' ms ', ' microsoft ', 'g')) || ' ', ' good looking ', ' good-looking ', 'g'), ' good looking ', ' good-looking ', 'g')) || ' ', ' hard working ', ' hard-working ', 'g'), ' hard working ', ' hard-working ', 'g')) || ' ', ' attention to detail ', ' attention-to-detail ', 'g'), ' attention to detail ', ' attention-to-detail ', 'g')), '\\', '', 'g'), '^\s+|\s+$', '', 'g')), lambda s: s <> ''), ' ') END AS requirements_clean
  FROM h
)
SELECT tier, uniqueid, postdate, downloaddate, requirements_clean FROM clean
