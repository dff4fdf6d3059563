WITH s AS (
  SELECT uniqueadid, postdate, downloaddate, title, description, experiencelevel, educationlevel, type, employtype, compensation, adstatus,
    row_number() OVER w AS place,
    list_filter([CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END,
                 CASE WHEN description IS DISTINCT FROM lag(description) OVER w THEN 'description' END,
                 CASE WHEN experiencelevel IS DISTINCT FROM lag(experiencelevel) OVER w THEN 'experiencelevel' END,
                 CASE WHEN educationlevel IS DISTINCT FROM lag(educationlevel) OVER w THEN 'educationlevel' END,
                 CASE WHEN type IS DISTINCT FROM lag(type) OVER w THEN 'type' END,
                 CASE WHEN employtype IS DISTINCT FROM lag(employtype) OVER w THEN 'employtype' END,
                 CASE WHEN compensation IS DISTINCT FROM lag(compensation) OVER w THEN 'compensation' END,
                 CASE WHEN adstatus IS DISTINCT FROM lag(adstatus) OVER w THEN 'adstatus' END], lambda x: x IS NOT NULL) AS changed
  FROM ad_snapshots WHERE adstatus <> 'NOT FOUND'
  WINDOW w AS (PARTITION BY uniqueadid, postdate ORDER BY downloaddate, title NULLS FIRST, description NULLS FIRST, experiencelevel NULLS FIRST,
               educationlevel NULLS FIRST, type NULLS FIRST, employtype NULLS FIRST, compensation NULLS FIRST, adstatus)
), v AS (
  SELECT *, sum(CASE WHEN place = 1 OR len(changed) > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY uniqueadid, postdate ORDER BY place) AS version_no FROM s
), r AS (
  SELECT uniqueadid, postdate, CAST(version_no AS INTEGER) AS version_no, min(downloaddate) AS valid_from, count(*) AS snapshots,
    CASE WHEN version_no = 1 THEN [] ELSE arg_min(changed, place) END AS changed, arg_min({'c': title}, place).c AS title,
    arg_min({'c': description}, place).c AS description, arg_min({'c': experiencelevel}, place).c AS experiencelevel,
    arg_min({'c': educationlevel}, place).c AS educationlevel, arg_min({'c': type}, place).c AS type,
    arg_min({'c': employtype}, place).c AS employtype, arg_min({'c': compensation}, place).c AS compensation, arg_min({'c': adstatus}, place).c AS adstatus
  FROM v GROUP BY uniqueadid, postdate, version_no
)
SELECT *, lead(valid_from) OVER (PARTITION BY uniqueadid, postdate ORDER BY version_no) AS valid_to FROM r
