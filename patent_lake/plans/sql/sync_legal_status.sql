-- Documents of the sync.law_status_search feed: records of used pages with a readable ad date.
WITH usable AS (
    SELECT * FROM search_pages
    WHERE task_name = 'sync.law_status_search' AND http_status = 200
      AND coalesce(try(json_type(body)) = 'OBJECT', false)
      AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false)
), used AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, page_uid DESC) = 1
), recs AS (
    SELECT u.run_id, u.page, CAST(e.key AS INTEGER) AS pos, e.value AS rec,
           CASE WHEN regexp_full_match(json_extract_string(e.value, '$.ad'),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(e.value, '$.ad'), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM used u, json_each(u.body, '$.context.records') e
    WHERE e.type = 'OBJECT'
)
SELECT run_id, page, pos, json_extract_string(rec, '$.pid') AS pid, json_extract_string(rec, '$.pno') AS pno,
       date_key, CAST(rec AS VARCHAR) AS doc
FROM recs WHERE date_key IS NOT NULL
