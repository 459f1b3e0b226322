-- Every delivered search page once: its records with their route, or the page itself if unreadable.
WITH deliveries AS (
    SELECT DISTINCT task_name, run_id, page, http_status, body,
           http_status = 200 AND coalesce(try(json_type(body)) = 'OBJECT', false)
           AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false) AS readable
    FROM search_pages
), records AS (
    SELECT d.task_name, d.run_id, d.page, CAST(e.key AS INTEGER) AS pos, CASE WHEN e.type = 'OBJECT' THEN e.value END AS rec
    FROM (SELECT * FROM deliveries WHERE readable) d, json_each(d.body, '$.context.records') e
), dates AS (
    SELECT *, rec->>'$.pid' AS pid,
           CASE WHEN task_name IN ('sync.transfer_record_search', 'sync.law_status_record_search') THEN rec->>'$.ilsad'
                WHEN task_name = 'sync.pledge_record_search' THEN rec->>'$.ppedd'
                WHEN task_name = 'sync.permit_record_search' THEN rec->>'$.crdd' ELSE rec->>'$.ad' END AS date
    FROM records
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                   THEN strftime(try_strptime(date, '%Y/%m/%d %H:%M:%S'), '%Y%m%d') END AS date_key
    FROM dates
)
SELECT task_name, run_id, page, CASE WHEN date_key IS NULL THEN 'rejected_record' ELSE 'document' END AS route,
       pos, pid, date_key, date_key IS NOT NULL AND NOT contains(task_name, '_record_') AS image_task
FROM dated
UNION ALL
SELECT task_name, run_id, page, 'unreadable_page', NULL, NULL, NULL, NULL FROM deliveries WHERE NOT coalesce(readable, false)
