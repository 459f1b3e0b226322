-- Landed records dated before the cursor of the run that fetched them.
WITH usable AS (
    SELECT * FROM search_pages
    WHERE http_status = 200
      AND coalesce(try(json_type(body)) = 'OBJECT', false)
      AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false)
), used AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id, page ORDER BY fetched_at DESC, page_uid DESC) = 1
), since AS (
    SELECT task_name, run_id, max(s) AS since FROM (
        SELECT task_name, run_id, left(split_part(params['express'], '>=', -1), 8) AS s FROM search_pages)
    WHERE regexp_full_match(s, '[0-9]{8}') GROUP BY ALL
), recs AS (
    SELECT u.task_name, u.run_id, u.page, CAST(e.key AS INTEGER) AS pos, e.value AS rec
    FROM used u, json_each(u.body, '$.context.records') e
    WHERE e.type = 'OBJECT'
), dated AS (
    SELECT r.*,
           CASE WHEN regexp_full_match(json_extract_string(r.rec, '$.' || t.inc_col),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(r.rec, '$.' || t.inc_col), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM recs r JOIN (SELECT DISTINCT task_name, max_dt, inc_col FROM sync_task) t USING (task_name)
)
SELECT d.task_name, d.run_id, d.page, d.pos, json_extract_string(d.rec, '$.pid') AS pid, d.date_key, s.since
FROM dated d JOIN since s USING (task_name, run_id)
WHERE d.date_key < s.since
