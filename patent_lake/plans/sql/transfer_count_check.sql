-- Warehouse rows whose transfer count disagrees with landed transfer records.
WITH page_recs AS (
    SELECT e.value AS rec
    FROM search_pages p, json_each(p.body, '$.context.records') e
    WHERE p.task_name = 'sync.transfer_record_search' AND p.http_status = 200
      AND coalesce(try(json_type(p.body)) = 'OBJECT', false)
      AND coalesce(try(json_type(p.body, '$.context.records')) = 'ARRAY', false)
      AND e.type = 'OBJECT'
), doc_recs AS (
    SELECT doc AS rec FROM patent_docs
    WHERE task_name = 'sync.transfer_record_search' AND coalesce(try(json_type(doc)) = 'OBJECT', false)
), transfers AS (
    SELECT pid, count(*) AS transfers FROM (
        SELECT DISTINCT json_extract_string(rec, '$.pid') AS pid, json_extract_string(rec, '$.ilsad') AS ilsad,
               json_extract_string(rec, '$.trfe') AS trfe
        FROM (SELECT * FROM page_recs UNION ALL SELECT * FROM doc_recs))
    WHERE pid IS NOT NULL GROUP BY pid
), o AS (
    SELECT pid, pno, CASE WHEN regexp_full_match(tcc, '-?[0-9]+') THEN CAST(tcc AS BIGINT) END AS tcc_value FROM ods_patent
)
SELECT o.pid, o.pno, o.tcc_value, coalesce(t.transfers, 0) AS transfers
FROM o LEFT JOIN transfers t USING (pid)
WHERE o.tcc_value IS NULL OR o.tcc_value <> coalesce(t.transfers, 0)
