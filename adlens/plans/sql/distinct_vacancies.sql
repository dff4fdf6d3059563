WITH RECURSIVE latest AS (
  SELECT s.uniqueadid, s.postdate, regexp_extract_all(lower(s.description), '[\p{L}\p{Nd}]+') AS w
  FROM ad_snapshots s LEFT JOIN ad_index i ON s.uniqueadid = i.uniqueadid AND s.postdate = i.postdate
  WHERE i.jobsector IS DISTINCT FROM 'Jobs Wanted' AND s.employtype IS DISTINCT FROM 'Job Seeker' AND regexp_matches(s.description, '[\p{L}\p{Nd}]')
  QUALIFY row_number() OVER (PARTITION BY s.uniqueadid, s.postdate ORDER BY s.downloaddate DESC, s.description DESC) = 1
), told AS (
  SELECT uniqueadid, postdate, list_sort(list_distinct(list_transform(generate_series(1, greatest(len(w) - 2, 1)), lambda i: array_to_string(w[i:i + 2], ' ')))) AS g
  FROM latest
), sets AS MATERIALIZED (
  SELECT g, row_number() OVER (ORDER BY g) AS id FROM (SELECT DISTINCT g FROM told)
), links AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM sets a JOIN sets b ON len(a.g) * 5 >= len(b.g) * 4 AND len(b.g) * 5 >= len(a.g) * 4
  WHERE len(list_intersect(a.g, b.g)) * 5 >= (len(a.g) + len(b.g) - len(list_intersect(a.g, b.g))) * 4
), reach AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), vacancy AS (
  SELECT t.uniqueadid, t.postdate, c.root FROM told t JOIN sets s USING (g) JOIN (SELECT a AS id, min(b) AS root FROM reach GROUP BY a) c USING (id)
)
SELECT uniqueadid, postdate, first_value(postdate) OVER w AS first_postdate, first_value(uniqueadid) OVER w AS first_id,
  count(*) OVER (PARTITION BY root) AS postings
FROM vacancy WINDOW w AS (PARTITION BY root ORDER BY postdate, uniqueadid)
