-- Pending work rows for main-feed document keys the work table lacks.
WITH keys AS (
    SELECT DISTINCT json_extract_string(doc, '$.pid') AS pid, json_extract_string(doc, '$.pno') AS pno
    FROM patent_docs
    WHERE task_name = 'sync.patent_search' AND coalesce(try(json_type(doc)) = 'OBJECT', false)
)
SELECT pid, pno, 0 AS patent_detail_status, 0 AS legal_detail_status
FROM keys k
WHERE pid IS NOT NULL AND pno IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sub_task s WHERE s.pid = k.pid AND s.pno = k.pno)
