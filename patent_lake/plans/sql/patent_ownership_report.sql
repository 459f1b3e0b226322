-- Holder, pledges and licences of each warehouse patent.
WITH page_recs AS (
    SELECT p.task_name, e.value AS rec
    FROM search_pages p, json_each(p.body, '$.context.records') e
    WHERE p.http_status = 200
      AND coalesce(try(json_type(p.body)) = 'OBJECT', false)
      AND coalesce(try(json_type(p.body, '$.context.records')) = 'ARRAY', false)
      AND e.type = 'OBJECT'
), recs AS (
    SELECT * FROM page_recs
    UNION ALL
    SELECT task_name, doc FROM patent_docs WHERE coalesce(try(json_type(doc)) = 'OBJECT', false)
), transfers AS (
    SELECT rec->>'$.pid' AS pid, rec->>'$.trfe' AS trfe, rec->>'$.ilsad' AS date,
           CASE WHEN regexp_full_match((rec->>'$.ilsad'), '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime((rec->>'$.ilsad'), '%Y/%m/%d %H:%M:%S'), '%Y%m%d') END AS date_key
    FROM recs WHERE task_name = 'sync.transfer_record_search'
), latest AS (
    SELECT * FROM transfers WHERE trfe IS NOT NULL AND date_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY date DESC, trfe DESC) = 1
), pledges AS (
    SELECT rec->>'$.pid' AS pid, count(DISTINCT rec->>'$.pcn') AS n
    FROM recs WHERE task_name = 'sync.pledge_record_search' GROUP BY 1
), licences AS (
    SELECT rec->>'$.pid' AS pid, count(DISTINCT rec->>'$.cno') AS n
    FROM recs WHERE task_name = 'sync.permit_record_search' GROUP BY 1
)
SELECT o.pid, o.pno, CASE WHEN l.pid IS NULL THEN o.apo ELSE l.trfe END AS holder, l.date_key AS held_since,
       o.aspo IS DISTINCT FROM CASE WHEN l.pid IS NULL THEN o.apo ELSE l.trfe END AS holder_stale,
       coalesce(p.n, 0) AS pledges, coalesce(c.n, 0) AS licences
FROM ods_patent o LEFT JOIN latest l ON o.pid = l.pid LEFT JOIN pledges p ON o.pid = p.pid LEFT JOIN licences c ON o.pid = c.pid
