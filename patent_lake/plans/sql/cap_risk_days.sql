-- Days on which one feed holds at least 10,000 distinct records.
WITH page_recs AS (
    SELECT p.task_name, e.value AS rec
    FROM search_pages p, json_each(p.body, '$.context.records') e
    WHERE p.http_status = 200
      AND coalesce(try(json_type(p.body)) = 'OBJECT', false)
      AND coalesce(try(json_type(p.body, '$.context.records')) = 'ARRAY', false)
      AND e.type = 'OBJECT'
), doc_recs AS (
    SELECT task_name, doc AS rec FROM patent_docs
    WHERE coalesce(try(json_type(doc)) = 'OBJECT', false)
), recs AS (
    SELECT * FROM page_recs UNION ALL SELECT * FROM doc_recs
), dated AS (
    SELECT DISTINCT r.task_name, json_extract_string(r.rec, '$.pid') AS pid, json_extract_string(r.rec, '$.pno') AS pno,
           CASE WHEN regexp_full_match(json_extract_string(r.rec, '$.' || t.inc_col),
                                       '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(json_extract_string(r.rec, '$.' || t.inc_col), '%Y/%m/%d %H:%M:%S'), '%Y%m%d')
           END AS date_key
    FROM recs r JOIN (SELECT DISTINCT task_name, inc_col FROM sync_task) t USING (task_name)
)
SELECT task_name, date_key, count(*) AS records
FROM dated WHERE pid IS NOT NULL AND date_key IS NOT NULL
GROUP BY ALL HAVING count(*) >= 10000
