-- Per landed run of each feed: pages landed, used and unreadable, records kept and rejected.
WITH parsed AS (
    SELECT *, http_status = 200
              AND coalesce(try(json_type(body)) = 'OBJECT', false)
              AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false) AS usable
    FROM search_pages
), pagestat AS (
    SELECT task_name, run_id, page, bool_or(usable) AS readable FROM parsed GROUP BY ALL
), pagecounts AS (
    SELECT task_name, run_id, count(*) AS pages_landed, count(*) FILTER (WHERE readable) AS pages_used,
           count(*) FILTER (WHERE NOT readable) AS pages_unreadable
    FROM pagestat GROUP BY ALL
), used AS (
    SELECT * FROM parsed WHERE usable
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id, page ORDER BY fetched_at DESC, page_uid DESC) = 1
), recs AS (
    SELECT u.task_name, u.run_id,
           CASE WHEN regexp_full_match(json_extract_string(e.value, '$.' || t.inc_col),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(e.value, '$.' || t.inc_col), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM used u, json_each(u.body, '$.context.records') e
    JOIN (SELECT DISTINCT task_name, max_dt, inc_col FROM sync_task) t ON t.task_name = u.task_name
    WHERE e.type = 'OBJECT'
), reccounts AS (
    SELECT task_name, run_id, count(date_key) AS records_kept, count(*) - count(date_key) AS records_rejected,
           max(date_key) AS newest_key
    FROM recs GROUP BY ALL
), since AS (
    SELECT task_name, run_id, max(s) AS since FROM (
        SELECT task_name, run_id, left(split_part(params['express'], '>=', -1), 8) AS s FROM search_pages)
    WHERE regexp_full_match(s, '[0-9]{8}') GROUP BY ALL
)
SELECT p.task_name, p.run_id, s.since, p.pages_landed, p.pages_used, p.pages_unreadable,
       coalesce(r.records_kept, 0) AS records_kept, coalesce(r.records_rejected, 0) AS records_rejected, r.newest_key
FROM pagecounts p LEFT JOIN reccounts r USING (task_name, run_id) LEFT JOIN since s USING (task_name, run_id)
