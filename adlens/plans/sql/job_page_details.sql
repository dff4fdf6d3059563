WITH p AS (
  SELECT url, fetched_at, job_id, post_date, html,
    html IS NOT NULL AND regexp_matches(html, '<div class="job-main-card"') AS found,
    html IS NOT NULL AND regexp_matches(html, '<div class="[^"]*\balert-danger\b[^"]*\balert-job\b') AS closed
  FROM fetched_pages WHERE kind = 'job'
), f AS (
  SELECT *,
    regexp_extract(html, '<p class="job-post-date" title="([^"]*)"', 1) AS post_title,
    list_transform(regexp_extract_all(html, '<dl><dt>[^<]*</dt><dd>[^<]*</dd>', 0), lambda x: struct_pack(
      k := replace(lower(regexp_replace(regexp_replace(regexp_replace(regexp_extract(x, '<dt>([^<]*)</dt>', 1),
             '^\s+|\s+$', '', 'g'), ':+$', ''), '^\s+|\s+$', '', 'g')), ' ', '_'),
      v := regexp_replace(regexp_replace(regexp_extract(x, '<dd>([^<]*)', 1), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))) AS attrs,
    regexp_extract_all(html, '<div class="applicants-stat-num">([^<]*)', 1) AS stats
  FROM p
), v AS (
  SELECT *,
    try_strptime(regexp_replace(regexp_replace(regexp_replace(post_title, '^\s+|\s+$', '', 'g'), '^[A-Za-z]+,\s*', ''),
                 '\s*at\s*', ' at '), '%B %d, %Y at %I:%M%p') AS posted,
    list_filter(attrs, lambda e: e.k = 'salary')[-1].v AS salary_text,
    list_filter(attrs, lambda e: e.k = 'languages')[-1].v AS languages_text,
    CASE WHEN regexp_matches(html, '<div class="about-job"><div class="labels-wrapper">')
         THEN list_transform(regexp_extract_all(regexp_extract(html, '<div class="about-job"><div class="labels-wrapper">(.*?)(</div>|$)', 1),
              '<a[^>]*>([^<]*)', 1), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS roles,
    CASE WHEN regexp_matches(html, '<div class="job-requirements"><meta content="')
         THEN CASE WHEN regexp_extract(html, '<div class="job-requirements"><meta content="([^"]*)"', 1) = '' THEN CAST([] AS VARCHAR[])
                   ELSE string_split(regexp_extract(html, '<div class="job-requirements"><meta content="([^"]*)"', 1), ', ') END END AS keywords,
    list_transform(regexp_extract_all(regexp_extract(html, '<div class="job-requirements">(.*?)(</ul>|$)', 1), '<li>([^<]*)', 1),
                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS requirements,
    CASE WHEN regexp_matches(html, '<div class="industries labels-wrapper">')
         THEN list_transform(regexp_extract_all(regexp_extract(html, '<div class="industries labels-wrapper">(.*?)(</div>|$)', 1),
              '<a[^>]*>([^<]*)', 1), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS industries
  FROM f
), typed AS (
  SELECT url, fetched_at, job_id AS uniqueid,
    coalesce(CAST(CASE WHEN found THEN posted END AS DATE), post_date) AS postdate,
    CASE WHEN found THEN strftime(posted, '%H:%M') END AS posttime,
    CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE) AS downloaddate,
    strftime(make_timestamp(epoch_us(fetched_at) + 7200000000), '%H:%M') AS downloadtime,
    CASE WHEN NOT found THEN 'NOT FOUND' WHEN closed THEN 'CLOSED' ELSE 'OPEN' END AS stat,
    CASE WHEN found THEN coalesce(CASE WHEN regexp_matches(html, 'class="job-title"') THEN regexp_replace(regexp_extract(html, 'class="job-title"[^>]*>([^<]*)', 1), '^\s+|\s+$', '', 'g') END, 'NA') END AS jobtitle,
    CASE WHEN found THEN coalesce(CASE WHEN regexp_matches(html, 'class="job-company-name"') THEN regexp_replace(regexp_extract(html, 'class="job-company-name"[^>]*>([^<]*)', 1), '^\s+|\s+$', '', 'g') END, 'NA') END AS company,
    CASE WHEN found THEN coalesce(CASE WHEN regexp_matches(html, 'class="job-company-location"') THEN regexp_replace(regexp_extract(html, 'class="job-company-location"[^>]*>([^<]*)', 1), '^\s+|\s+$', '', 'g') END, 'NA') END AS location,
    CASE WHEN found THEN coalesce(TRY_CAST(nullif(replace(regexp_extract(regexp_extract(html, '<div class="applicants-num">([^<]*)', 1), '([0-9][0-9,]*)', 1), ',', ''), '') AS BIGINT), 0) END AS num_applicants,
    CASE WHEN found THEN coalesce(TRY_CAST(nullif(replace(regexp_extract(regexp_extract(html, '<span class="vacancies-num">([^<]*)', 1), '([0-9][0-9,]*)', 1), ',', ''), '') AS BIGINT), 0) END AS num_vacancies,
    CASE WHEN found THEN coalesce(TRY_CAST(nullif(replace(regexp_extract(coalesce(stats[1], ''), '([0-9][0-9,]*)', 1), ',', ''), '') AS BIGINT), 0) END AS num_seen,
    CASE WHEN found THEN coalesce(TRY_CAST(nullif(replace(regexp_extract(coalesce(stats[2], ''), '([0-9][0-9,]*)', 1), ',', ''), '') AS BIGINT), 0) END AS num_shortlisted,
    CASE WHEN found THEN coalesce(TRY_CAST(nullif(replace(regexp_extract(coalesce(stats[3], ''), '([0-9][0-9,]*)', 1), ',', ''), '') AS BIGINT), 0) END AS num_rejected,
    CASE WHEN found THEN coalesce(list_filter(attrs, lambda e: e.k = 'experience_needed')[-1].v, 'NA') END AS experience_needed,
    CASE WHEN found THEN coalesce(list_filter(attrs, lambda e: e.k = 'career_level')[-1].v, 'NA') END AS career_level,
    CASE WHEN found THEN coalesce(list_filter(attrs, lambda e: e.k = 'job_type')[-1].v, 'NA') END AS job_type,
    CASE WHEN found THEN CASE WHEN salary_text IS NULL THEN ['NA']
                              WHEN list_contains(string_split(salary_text, ','), 'Negotiable') THEN string_split(salary_text, ',')
                              ELSE [replace(salary_text, ',', '')] END END AS salary,
    CASE WHEN found THEN coalesce(list_filter(attrs, lambda e: e.k = 'education_level')[-1].v, 'NA') END AS education_level,
    CASE WHEN found THEN coalesce(list_filter(attrs, lambda e: e.k = 'gender')[-1].v, 'NA') END AS gender,
    CASE WHEN found THEN coalesce(list_filter(attrs, lambda e: e.k = 'travel_frequency')[-1].v, 'NA') END AS travel_frequency,
    CASE WHEN found AND languages_text IS NOT NULL THEN string_split(languages_text, ',') END AS languages,
    CASE WHEN found THEN coalesce(CASE WHEN regexp_matches(html, '<span class="vacancies-num">') THEN regexp_replace(regexp_extract(html, '<span class="vacancies-num">([^<]*)', 1), '^\s+|\s+$', '', 'g') END, 'NA') END AS vacancies,
    CASE WHEN found THEN roles END AS roles,
    CASE WHEN found THEN keywords END AS keywords,
    CASE WHEN found THEN requirements END AS requirements,
    CASE WHEN found THEN industries END AS industries
  FROM v
)
SELECT DISTINCT * FROM typed
