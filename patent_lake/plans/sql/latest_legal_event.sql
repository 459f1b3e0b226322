-- Each patent's most recent legal event.
WITH latest AS (
    SELECT * FROM detail_responses
    WHERE endpoint = 'law' AND http_status = 200 AND coalesce(try(json_type(body)) = 'OBJECT', false)
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY fetched_at DESC, resp_uid DESC) = 1
), events AS (
    SELECT l.resp_uid, l.fetched_at, l.pid AS request_pid, CAST(e.key AS INTEGER) AS pos, e.value AS ev
    FROM latest l, json_each(l.body, '$.context.records[0]') e
    WHERE coalesce(try(json_type(l.body, '$.context.records[0]')) = 'ARRAY', false) AND e.type = 'OBJECT'
), dated AS (
    SELECT coalesce(json_extract_string(ev, '$.pid'), request_pid) AS pid, pos, fetched_at, resp_uid,
           json_extract_string(ev, '$.ilsc') AS ilsc, json_extract_string(ev, '$.ilst') AS ilst,
           CASE WHEN regexp_full_match(json_extract_string(ev, '$.ilsad'), '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(ev, '$.ilsad'), '%Y/%m/%d %H:%M:%S'), '%Y%m%d') END AS date_key
    FROM events
)
SELECT pid, date_key, ilsc, ilst FROM dated WHERE date_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY date_key DESC, pos DESC, fetched_at DESC, resp_uid DESC) = 1
