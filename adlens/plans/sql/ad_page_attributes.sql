WITH p AS (
  SELECT DISTINCT url, fetched_at, ad_id, html FROM fetched_pages WHERE kind = 'ad' AND html IS NOT NULL
), a AS (
  SELECT *, regexp_extract_all(html, '<th>[^<]*</th><td><strong>[^<]*</strong>') AS pairs FROM p
), kv AS (
  SELECT url, fetched_at, ad_id,
    list_transform(pairs, lambda x: struct_pack(
      k := regexp_replace(regexp_extract(x, '<th>([^<]*)</th>', 1), '^\s+|\s+$', '', 'g'),
      v := regexp_replace(regexp_replace(regexp_extract(x, '<strong>([^<]*)</strong>', 1), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))) AS kv
  FROM a
)
SELECT url, fetched_at, ad_id,
  list_filter(kv, lambda e: e.k = 'Experience Level')[-1].v AS experiencelevel,
  list_filter(kv, lambda e: e.k = 'Employment Type')[-1].v AS employtype,
  list_filter(kv, lambda e: e.k = 'Education Level')[-1].v AS educationlevel,
  list_filter(kv, lambda e: e.k = 'Type')[-1].v AS type,
  list_filter(kv, lambda e: e.k = 'Compensation')[-1].v AS compensation_text
FROM kv
