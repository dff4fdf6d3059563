WITH p AS (
  SELECT DISTINCT url, fetched_at, kind, ad_id, job_id, html FROM fetched_pages WHERE kind IN ('ad', 'job')
)
SELECT url, fetched_at, kind, CASE WHEN kind = 'ad' THEN ad_id ELSE job_id END AS id,
  CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE) AS downloaddate,
  CASE WHEN html IS NULL THEN 'NOT FOUND'
       WHEN kind = 'ad' AND NOT regexp_matches(html, '<div class="[^"]*\bofferheadinner\b[^"]*"') THEN 'NOT FOUND'
       WHEN kind = 'job' AND NOT regexp_matches(html, '<div class="[^"]*\bjob-main-card\b[^"]*"') THEN 'NOT FOUND'
       WHEN kind = 'job' AND regexp_matches(html, '<div class="[^"]*\balert-danger\b[^"]*"')
                         AND regexp_matches(html, '<div class="[^"]*\balert-job\b[^"]*"') THEN 'CLOSED'
       WHEN kind = 'ad' AND NOT regexp_matches(html,
            '<span class="pdingleft10 brlefte5">[^<]*at\s*[0-9]{1,2}:[0-9]{2},\s*[0-9]{1,2} [A-Za-z]+ [0-9]{4},\s*Ad ID:\s*[0-9]+') THEN 'CLOSED'
       ELSE 'OPEN' END AS status
FROM p
