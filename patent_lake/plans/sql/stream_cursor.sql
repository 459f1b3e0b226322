-- Each feed's cursor after every landed page has streamed past.
WITH recs AS (
    SELECT p.task_name, e.value AS rec
    FROM search_pages p, json_each(p.body, '$.context.records') e
    WHERE p.http_status = 200
      AND coalesce(try(json_type(p.body)) = 'OBJECT', false)
      AND coalesce(try(json_type(p.body, '$.context.records')) = 'ARRAY', false)
      AND e.type = 'OBJECT'
), dated AS (
    SELECT r.task_name, t.inc_col,
           CASE WHEN regexp_full_match(json_extract_string(r.rec, '$.' || t.inc_col),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(r.rec, '$.' || t.inc_col), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM recs r JOIN (SELECT DISTINCT task_name, inc_col FROM sync_task) t USING (task_name)
), newest AS (
    SELECT task_name, inc_col, max(date_key) AS newest FROM dated GROUP BY task_name, inc_col
)
SELECT t.task_name,
       CASE WHEN t.max_dt IS NULL THEN n.newest WHEN n.newest IS NULL THEN t.max_dt ELSE greatest(t.max_dt, n.newest) END AS max_dt
FROM sync_task t LEFT JOIN newest n ON t.task_name = n.task_name AND t.inc_col IS NOT DISTINCT FROM n.inc_col
