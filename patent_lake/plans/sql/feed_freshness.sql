-- Per feed: stored cursor, newest landed date key, lag in days, latest landing time.
WITH page_recs AS (
    SELECT p.task_name, e.value AS rec
    FROM search_pages p, json_each(p.body, '$.context.records') e
    WHERE p.http_status = 200
      AND coalesce(try(json_type(p.body)) = 'OBJECT', false)
      AND coalesce(try(json_type(p.body, '$.context.records')) = 'ARRAY', false)
      AND e.type = 'OBJECT'
), doc_recs AS (
    SELECT task_name, doc AS rec FROM patent_docs
    WHERE coalesce(try(json_type(doc)) = 'OBJECT', false)
), recs AS (
    SELECT * FROM page_recs UNION ALL SELECT * FROM doc_recs
), dated AS (
    SELECT r.task_name, t.inc_col,
           CASE WHEN regexp_full_match(json_extract_string(r.rec, '$.' || t.inc_col),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(r.rec, '$.' || t.inc_col), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM recs r JOIN (SELECT DISTINCT task_name, inc_col FROM sync_task) t USING (task_name)
), newest AS (
    SELECT task_name, inc_col, max(date_key) AS newest_key FROM dated GROUP BY task_name, inc_col
), landed AS (
    SELECT task_name, max(ts) AS last_landed_at FROM (
        SELECT task_name, fetched_at AS ts FROM search_pages
        UNION ALL SELECT task_name, landed_at FROM patent_docs) GROUP BY task_name
)
SELECT t.task_name, t.max_dt, n.newest_key,
       CAST(date_diff('day', try_strptime(t.max_dt, '%Y%m%d'), try_strptime(n.newest_key, '%Y%m%d')) AS INTEGER) AS lag_days,
       l.last_landed_at
FROM sync_task t LEFT JOIN newest n ON t.task_name = n.task_name AND t.inc_col IS NOT DISTINCT FROM n.inc_col
LEFT JOIN landed l ON t.task_name = l.task_name
