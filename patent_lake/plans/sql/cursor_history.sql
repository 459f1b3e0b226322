-- Per feed, each record that raised the running maximum date in arrival order.
WITH usable AS (
    SELECT * FROM search_pages
    WHERE http_status = 200
      AND coalesce(try(json_type(body)) = 'OBJECT', false)
      AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false)
), used AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id, page ORDER BY fetched_at DESC, page_uid DESC) = 1
), recs AS (
    SELECT u.task_name, u.fetched_at, u.page_uid, CAST(e.key AS INTEGER) AS pos, e.value AS rec
    FROM used u, json_each(u.body, '$.context.records') e
    WHERE e.type = 'OBJECT'
), dated AS (
    SELECT r.task_name, r.fetched_at, r.page_uid, r.pos,
           CASE WHEN regexp_full_match(json_extract_string(r.rec, '$.' || t.inc_col),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(r.rec, '$.' || t.inc_col), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM recs r JOIN (SELECT DISTINCT task_name, max_dt, inc_col FROM sync_task) t USING (task_name)
), seq AS (
    SELECT task_name, date_key,
           row_number() OVER (PARTITION BY task_name ORDER BY fetched_at, page_uid, pos) AS seq,
           max(date_key) OVER (PARTITION BY task_name ORDER BY fetched_at, page_uid, pos
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM dated WHERE date_key IS NOT NULL
)
SELECT task_name, seq, date_key AS max_dt FROM seq WHERE prior IS NULL OR date_key > prior
