-- Landed runs whose first page gives no readable total or page size.
WITH firsts AS (
    SELECT * FROM search_pages
    WHERE page = 1 AND http_status = 200 AND coalesce(try(json_type(body)) = 'OBJECT', false)
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id ORDER BY fetched_at DESC, page_uid DESC) = 1
), ok AS (
    SELECT task_name, run_id FROM firsts
    WHERE (json_extract_string(body, '$.total') = '' OR regexp_full_match(json_extract_string(body, '$.total'), '-?[0-9]+'))
      AND regexp_full_match(json_extract_string(body, '$.page_row'), '-?[0-9]+')
      AND CAST(json_extract_string(body, '$.page_row') AS BIGINT) > 0
)
SELECT DISTINCT task_name, run_id, 'no readable total on page 1' AS reason
FROM search_pages WHERE (task_name, run_id) NOT IN (SELECT (task_name, run_id) FROM ok)
