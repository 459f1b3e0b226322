-- Per landed run: expected, used and missing pages, and records against the total.
WITH usable AS (
    SELECT * FROM search_pages
    WHERE http_status = 200
      AND coalesce(try(json_type(body)) = 'OBJECT', false)
      AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false)
), used AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id, page ORDER BY fetched_at DESC, page_uid DESC) = 1
), firsts AS (
    SELECT task_name, run_id,
           CASE WHEN json_extract_string(body, '$.total') = '' THEN 0
                WHEN regexp_full_match(json_extract_string(body, '$.total'), '-?[0-9]+')
                THEN CAST(json_extract_string(body, '$.total') AS BIGINT) END AS total
    FROM used WHERE page = 1
), runs AS (
    SELECT DISTINCT task_name, run_id FROM search_pages
), per_run AS (
    SELECT u.task_name, u.run_id, count(DISTINCT u.page) AS used_pages,
           sum(json_array_length(u.body, '$.context.records')) AS records,
           count(DISTINCT CASE WHEN u.page BETWEEN 1 AND CAST(ceil(CASE WHEN f.total IS NOT NULL THEN least(f.total, 10000) END / 50) AS INTEGER) THEN u.page END) AS in_range
    FROM used u LEFT JOIN firsts f USING (task_name, run_id)
    GROUP BY ALL
)
SELECT r.run_id, r.task_name, f.total,
       CAST(ceil(CASE WHEN f.total IS NOT NULL THEN least(f.total, 10000) END / 50) AS INTEGER) AS expected_pages,
       CAST(coalesce(p.used_pages, 0) AS INTEGER) AS used_pages,
       CAST(CAST(ceil(CASE WHEN f.total IS NOT NULL THEN least(f.total, 10000) END / 50) AS INTEGER) - coalesce(p.in_range, 0) AS INTEGER) AS missing_pages,
       CAST(coalesce(p.records, 0) AS BIGINT) AS records,
       CASE WHEN f.total IS NOT NULL THEN
           (CAST(ceil(least(f.total, 10000) / 50) AS INTEGER) - coalesce(p.in_range, 0)) = 0
           AND coalesce(p.records, 0) = least(f.total, 10000) END AS complete
FROM runs r LEFT JOIN firsts f USING (task_name, run_id) LEFT JOIN per_run p USING (task_name, run_id)
