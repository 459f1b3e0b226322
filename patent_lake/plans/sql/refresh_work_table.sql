-- The work table with new patents, and overtaken legal details pending again.
WITH page_recs AS (
    SELECT p.task_name, e.value AS rec
    FROM search_pages p, json_each(p.body, '$.context.records') e
    WHERE p.http_status = 200
      AND coalesce(try(json_type(p.body)) = 'OBJECT', false)
      AND coalesce(try(json_type(p.body, '$.context.records')) = 'ARRAY', false)
      AND e.type = 'OBJECT'
), patents AS (
    SELECT DISTINCT rec->>'$.pid' AS pid, rec->>'$.pno' AS pno
    FROM page_recs WHERE task_name = 'sync.patent_search'
      AND CASE WHEN regexp_full_match((rec->>'$.ad'), '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime((rec->>'$.ad'), '%Y/%m/%d %H:%M:%S'), '%Y%m%d') END IS NOT NULL
), statuses AS (
    SELECT rec->>'$.pid' AS pid, max(CASE WHEN regexp_full_match((rec->>'$.ilsad'), '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime((rec->>'$.ilsad'), '%Y/%m/%d %H:%M:%S'), '%Y%m%d') END) AS day
    FROM page_recs WHERE task_name = 'sync.law_status_record_search' GROUP BY 1
), work AS (
    SELECT s.*, coalesce(s.legal_detail_status = 1 AND t.day >= strftime(s.update_time, '%Y%m%d'), false) AS reopened
    FROM sub_task s LEFT JOIN statuses t ON s.pid = t.pid
)
SELECT pid, pno, patent_detail_status, CASE WHEN reopened THEN 0 ELSE legal_detail_status END AS legal_detail_status,
       create_time, CASE WHEN reopened THEN TIMESTAMP '2026-12-31' ELSE update_time END AS update_time
FROM work
UNION ALL
SELECT pid, pno, 0, 0, TIMESTAMP '2026-12-31', TIMESTAMP '2026-12-31'
FROM patents p
WHERE pid IS NOT NULL AND pno IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sub_task s WHERE s.pid = p.pid AND s.pno = p.pno)
