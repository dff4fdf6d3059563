SELECT downloaddate, 'downloadtime' AS column_name, count(downloadtime) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'uniqueadid' AS column_name, count(uniqueadid) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'postdate' AS column_name, count(postdate) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'posttime' AS column_name, count(posttime) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'pageviews' AS column_name, count(pageviews) AS non_null, avg(pageviews) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'title' AS column_name, count(title) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'experiencelevel' AS column_name, count(experiencelevel) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'educationlevel' AS column_name, count(educationlevel) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'type' AS column_name, count(type) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'employtype' AS column_name, count(employtype) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'compensation' AS column_name, count(compensation) AS non_null, avg(compensation) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'description' AS column_name, count(description) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'textlanguage' AS column_name, count(textlanguage) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'userhref' AS column_name, count(userhref) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'username' AS column_name, count(username) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'userjoinyear' AS column_name, count(userjoinyear) AS non_null, avg(userjoinyear) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'userjoinmt' AS column_name, count(userjoinmt) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'emailavail' AS column_name, count(emailavail) AS non_null, avg(emailavail) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'phoneavail' AS column_name, count(phoneavail) AS non_null, avg(phoneavail) AS mean FROM ad_snapshots GROUP BY downloaddate
UNION ALL
SELECT downloaddate, 'adstatus' AS column_name, count(adstatus) AS non_null, CAST(NULL AS DOUBLE) AS mean FROM ad_snapshots GROUP BY downloaddate
