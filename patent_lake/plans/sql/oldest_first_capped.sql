-- The oldest 10,000 main-feed records by application date.
WITH usable AS (
    SELECT * FROM search_pages
    WHERE task_name = 'sync.patent_search' AND http_status = 200
      AND coalesce(try(json_type(body)) = 'OBJECT', false)
      AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false)
), used AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id, page ORDER BY fetched_at DESC, page_uid DESC) = 1
), recs AS (
    SELECT u.run_id, u.page, CAST(e.key AS INTEGER) AS pos,
           json_extract_string(e.value, '$.pid') AS pid, json_extract_string(e.value, '$.pno') AS pno,
           CASE WHEN regexp_full_match(json_extract_string(e.value, '$.ad'),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(e.value, '$.ad'), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM used u, json_each(u.body, '$.context.records') e
    WHERE e.type = 'OBJECT'
), ranked AS (
    SELECT row_number() OVER (ORDER BY date_key, pid NULLS FIRST, pno NULLS FIRST, run_id, page, pos) AS rank, *
    FROM recs WHERE date_key IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, pid, pno, date_key, run_id, page, pos FROM ranked WHERE rank <= 10000
