-- Per feed, landed records matching its cursor condition and their distinct pids.
WITH usable AS (
    SELECT * FROM search_pages
    WHERE http_status = 200
      AND coalesce(try(json_type(body)) = 'OBJECT', false)
      AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false)
), used AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id, page ORDER BY fetched_at DESC, page_uid DESC) = 1
), recs AS (
    SELECT u.task_name, e.value AS rec
    FROM used u, json_each(u.body, '$.context.records') e
    WHERE e.type = 'OBJECT'
), dated AS (
    SELECT r.task_name, t.max_dt, t.inc_col, json_extract_string(r.rec, '$.pid') AS pid,
           CASE WHEN regexp_full_match(json_extract_string(r.rec, '$.' || t.inc_col),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(r.rec, '$.' || t.inc_col), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM recs r JOIN (SELECT DISTINCT task_name, max_dt, inc_col FROM sync_task) t USING (task_name)
), hits AS (
    SELECT task_name, max_dt, inc_col, count(*) AS records, count(DISTINCT pid) AS distinct_pids
    FROM dated WHERE date_key >= max_dt GROUP BY ALL
)
SELECT t.task_name, coalesce(h.records, 0) AS records, coalesce(h.distinct_pids, 0) AS distinct_pids
FROM sync_task t LEFT JOIN hits h
  ON t.task_name = h.task_name AND t.max_dt = h.max_dt AND t.inc_col IS NOT DISTINCT FROM h.inc_col
