WITH p AS (
  SELECT url, fetched_at, ad_id, post_date, html,
    html IS NOT NULL AND regexp_matches(html, '<div class="[^"]*\bofferheadinner\b') AS found
  FROM fetched_pages WHERE kind = 'ad'
), f AS (
  SELECT *,
    regexp_extract(html, '<span class="pdingleft10 brlefte5">([^<]*)', 1) AS header,
    list_transform(regexp_extract_all(html, '<th>[^<]*</th><td><strong>[^<]*</strong>', 0), lambda x: struct_pack(
      k := regexp_replace(regexp_extract(x, '<th>([^<]*)</th>', 1), '^\s+|\s+$', '', 'g'),
      v := regexp_replace(regexp_replace(regexp_extract(x, '<strong>([^<]*)</strong>', 1), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))) AS attrs,
    CASE WHEN regexp_matches(html, 'id="textContent">') THEN regexp_extract(html, 'id="textContent">([^<]*)', 1) END AS body,
    regexp_extract(html, '<div class="pdingtop10">[^<]*(?:<strong>)?([0-9][0-9,]*)', 1) AS views,
    regexp_extract(html, '<div class="pricelabel tcenter">(?:<strong>)?([^<]*)', 1) AS price,
    regexp_extract(html, '<p class="user-box__info__age">[^<]*since\s+([A-Za-z]+)\s+([0-9]{4})', 1) AS join_month,
    regexp_extract(html, '<p class="user-box__info__age">[^<]*since\s+([A-Za-z]+)\s+([0-9]{4})', 2) AS join_year
  FROM p
), g AS (
  SELECT *,
    found AND regexp_matches(coalesce(header, ''),
      'at\s*[0-9]{1,2}:[0-9]{2},\s*[0-9]{1,2} [A-Za-z]+ [0-9]{4},\s*Ad ID:\s*[0-9]+') AS is_open,
    TRY_CAST(regexp_extract(header, 'at\s*([0-9]{1,2}):([0-9]{2}),', 1) AS INTEGER) AS hh,
    TRY_CAST(regexp_extract(header, 'at\s*([0-9]{1,2}):([0-9]{2}),', 2) AS INTEGER) AS mm,
    list_filter(attrs, lambda e: e.k = 'Compensation')[-1].v AS comp_attr
  FROM f
), typed AS (
  SELECT url, fetched_at,
    CAST(make_timestamp(epoch_us(fetched_at) + 7200000000) AS DATE) AS downloaddate,
    strftime(make_timestamp(epoch_us(fetched_at) + 7200000000), '%H:%M') AS downloadtime,
    ad_id AS uniqueadid, post_date AS postdate,
    CASE WHEN is_open AND hh BETWEEN 0 AND 23 AND mm BETWEEN 0 AND 59
         THEN lpad(CAST(hh AS VARCHAR), 2, '0') || ':' || lpad(CAST(mm AS VARCHAR), 2, '0') END AS posttime,
    CASE WHEN is_open THEN TRY_CAST(nullif(replace(views, ',', ''), '') AS BIGINT) END AS pageviews,
    CASE WHEN found THEN regexp_replace(regexp_extract(html, 'offerheadinner[^"]*"><h1>([^<]*)', 1), '^\s+|\s+$', '', 'g') END AS title,
    CASE WHEN found THEN list_filter(attrs, lambda e: e.k = 'Experience Level')[-1].v END AS experiencelevel,
    CASE WHEN found THEN list_filter(attrs, lambda e: e.k = 'Education Level')[-1].v END AS educationlevel,
    CASE WHEN found THEN list_filter(attrs, lambda e: e.k = 'Type')[-1].v END AS type,
    CASE WHEN found THEN list_filter(attrs, lambda e: e.k = 'Employment Type')[-1].v END AS employtype,
    CASE WHEN found THEN coalesce(
      TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, ',', ''), 'EGP', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                    THEN regexp_replace(replace(replace(price, ',', ''), 'EGP', ''), '^\s+|\s+$', '', 'g') END AS BIGINT),
      TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(replace(replace(comp_attr, ',', ''), 'EGP', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                    THEN regexp_replace(replace(replace(comp_attr, ',', ''), 'EGP', ''), '^\s+|\s+$', '', 'g') END AS BIGINT)) END AS compensation,
    CASE WHEN found THEN replace(replace(body, chr(13), ' '), chr(10), '>') END AS description,
    CASE WHEN found AND body IS NOT NULL THEN CASE WHEN regexp_matches(body, '[؀-ۿ]') THEN 'AR' ELSE 'EN' END END AS textlanguage,
    CASE WHEN found AND regexp_matches(html, '<div class="user-box"><a href="') THEN regexp_extract(html, '<div class="user-box"><a href="([^"]*)"', 1) END AS userhref,
    CASE WHEN found AND regexp_matches(html, '<p class="user-box__info__name">') THEN regexp_replace(regexp_extract(html, '<p class="user-box__info__name">([^<]*)', 1), '^\s+|\s+$', '', 'g') END AS username,
    CASE WHEN found THEN TRY_CAST(nullif(join_year, '') AS INTEGER) END AS userjoinyear,
    CASE WHEN found THEN nullif(join_month, '') END AS userjoinmt,
    CASE WHEN found THEN CASE WHEN regexp_matches(html, '<div class="contactbox innerbox[^"]*">[^<]*Email Seller') THEN 1 ELSE 0 END END AS emailavail,
    CASE WHEN found THEN CASE WHEN regexp_matches(html, '<div class="contactbox-indent[^"]*">[^<]*Show phone') THEN 1 ELSE 0 END END AS phoneavail,
    CASE WHEN NOT found THEN 'NOT FOUND' WHEN is_open THEN 'OPEN' ELSE 'CLOSED' END AS adstatus
  FROM g
)
SELECT DISTINCT * FROM typed
