-- Legal events for keys pending legal details, one row each.
WITH pending AS (
    SELECT DISTINCT pid FROM sub_task WHERE coalesce(legal_detail_status, 0) = 0 AND pid IS NOT NULL
), latest AS (
    SELECT d.* FROM detail_responses d JOIN pending USING (pid)
    WHERE d.endpoint = 'law' AND d.http_status = 200 AND coalesce(try(json_type(d.body)) = 'OBJECT', false)
    QUALIFY row_number() OVER (PARTITION BY d.pid ORDER BY d.fetched_at DESC, d.resp_uid DESC) = 1
), events AS (
    SELECT l.resp_uid, CAST(e.key AS INTEGER) AS pos, l.pid AS request_pid, e.value AS ev,
           coalesce(json_extract_string(e.value, '$.pid'), l.pid) AS pid
    FROM latest l, json_each(l.body, '$.context.records[0]') e
    WHERE coalesce(try(json_type(l.body, '$.context.records[0]')) = 'ARRAY', false) AND e.type = 'OBJECT'
)
SELECT resp_uid, pos, request_pid, pid,
       json_extract_string(ev, '$.ilsad') AS ilsad, json_extract_string(ev, '$.ilsc') AS ilsc,
       json_extract_string(ev, '$.ilst') AS ilst,
       CAST(json_merge_patch(ev, json_object('pid', pid)) AS VARCHAR) AS doc
FROM events
