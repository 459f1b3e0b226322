-- Next cursor per feed from records on pages before each run's first unreadable page.
WITH parsed AS (
    SELECT *, http_status = 200
              AND coalesce(try(json_type(body)) = 'OBJECT', false)
              AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false) AS usable
    FROM search_pages
), used AS (
    SELECT * FROM parsed WHERE usable
    QUALIFY row_number() OVER (PARTITION BY task_name, run_id, page ORDER BY fetched_at DESC, page_uid DESC) = 1
), bad AS (
    SELECT task_name, run_id, min(page) AS first_bad
    FROM (SELECT task_name, run_id, page FROM parsed GROUP BY ALL HAVING NOT bool_or(usable))
    GROUP BY ALL
), recs AS (
    SELECT u.task_name, u.run_id, u.page, e.value AS rec
    FROM used u, json_each(u.body, '$.context.records') e
    WHERE e.type = 'OBJECT'
), dated AS (
    SELECT r.task_name, t.inc_col, r.run_id, r.page,
           CASE WHEN regexp_full_match(json_extract_string(r.rec, '$.' || t.inc_col),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(r.rec, '$.' || t.inc_col), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM recs r JOIN (SELECT DISTINCT task_name, inc_col FROM sync_task) t USING (task_name)
), counted AS (
    SELECT d.task_name, d.inc_col, max(d.date_key) AS newest, count(*) AS n
    FROM dated d LEFT JOIN bad b USING (task_name, run_id)
    WHERE d.date_key IS NOT NULL AND (b.first_bad IS NULL OR d.page < b.first_bad)
    GROUP BY d.task_name, d.inc_col
)
SELECT t.task_name, t.max_dt AS old_max_dt,
       CASE WHEN t.max_dt IS NULL THEN c.newest WHEN c.newest IS NULL THEN t.max_dt ELSE greatest(t.max_dt, c.newest) END AS new_max_dt,
       coalesce(c.n, 0) AS counted
FROM sync_task t LEFT JOIN counted c ON t.task_name = c.task_name AND t.inc_col IS NOT DISTINCT FROM c.inc_col
