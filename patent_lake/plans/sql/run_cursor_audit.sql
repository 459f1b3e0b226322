-- Per run: the date it asked from, and the greatest record date landed before it began.
WITH runs AS (
    SELECT task_name, run_id, min(fetched_at) AS started_at,
           max(nullif(regexp_extract(params['express'], '.*>=([0-9]{8})', 1), '')) AS since
    FROM search_pages GROUP BY ALL
), recs AS (
    SELECT p.task_name, p.fetched_at AS landed_at, e.value AS rec
    FROM search_pages p, json_each(p.body, '$.context.records') e
    WHERE p.http_status = 200
      AND coalesce(try(json_type(p.body)) = 'OBJECT', false)
      AND coalesce(try(json_type(p.body, '$.context.records')) = 'ARRAY', false)
      AND e.type = 'OBJECT'
    UNION ALL
    SELECT task_name, landed_at, doc FROM patent_docs WHERE coalesce(try(json_type(doc)) = 'OBJECT', false)
), dates AS (
    SELECT task_name, landed_at,
           CASE WHEN task_name IN ('sync.transfer_record_search', 'sync.law_status_record_search') THEN rec->>'$.ilsad'
                WHEN task_name = 'sync.pledge_record_search' THEN rec->>'$.ppedd'
                WHEN task_name = 'sync.permit_record_search' THEN rec->>'$.crdd' ELSE rec->>'$.ad' END AS date
    FROM recs
), landings AS (
    SELECT task_name, landed_at, max(strftime(try_strptime(date, '%Y/%m/%d %H:%M:%S'), '%Y%m%d')) AS date_key
    FROM dates
    WHERE regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    GROUP BY ALL
), audit AS (
    SELECT r.task_name, run_id, started_at, since, max(date_key) AS cursor_in_force
    FROM runs r LEFT JOIN landings l ON l.task_name = r.task_name AND l.landed_at < r.started_at
    GROUP BY ALL
)
SELECT *, CAST(date_diff('day', try_strptime(cursor_in_force, '%Y%m%d'), try_strptime(since, '%Y%m%d')) AS INTEGER) AS skipped_days
FROM audit
