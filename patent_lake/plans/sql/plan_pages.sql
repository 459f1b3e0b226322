-- Pages each run must fetch, from the total on its first page, capped per run.
WITH firsts AS (
    SELECT * FROM search_pages
    WHERE page = 1 AND http_status = 200 AND coalesce(try(json_type(body)) = 'OBJECT', false)
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id ORDER BY fetched_at DESC, page_uid DESC) = 1
), vals AS (
    SELECT task_name, run_id,
           CASE WHEN json_extract_string(body, '$.total') = '' THEN 0
                WHEN regexp_full_match(json_extract_string(body, '$.total'), '-?[0-9]+')
                THEN CAST(json_extract_string(body, '$.total') AS BIGINT) END AS total,
           CASE WHEN json_extract_string(body, '$.page_row') = '' THEN 0
                WHEN regexp_full_match(json_extract_string(body, '$.page_row'), '-?[0-9]+')
                THEN CAST(json_extract_string(body, '$.page_row') AS BIGINT) END AS page_row
    FROM firsts
), planned AS (
    SELECT task_name, run_id, CAST(ceil(least(total, 10000) / page_row) AS INTEGER) AS n
    FROM vals WHERE total IS NOT NULL AND page_row > 0
)
SELECT task_name, run_id, CAST(g.page AS INTEGER) AS page
FROM planned, generate_series(1, n) AS g(page)
WHERE n > 0
