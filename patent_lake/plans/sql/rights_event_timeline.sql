-- Each patent's distinct rights events in order of their date and other columns.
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
), events AS (
    SELECT rec->>'$.pid' AS pid, rec->>'$.ilsad' AS date, 'transfer' AS kind, rec->>'$.trfo' AS from_party, rec->>'$.trfe' AS to_party, rec->>'$.trtype' AS detail
    FROM recs WHERE task_name = 'sync.transfer_record_search'
    UNION ALL
    SELECT rec->>'$.pid' AS pid, rec->>'$.ppedd' AS date, 'pledge' AS kind, rec->>'$.pldo' AS from_party, rec->>'$.plde' AS to_party, rec->>'$.pcn' AS detail
    FROM recs WHERE task_name = 'sync.pledge_record_search'
    UNION ALL
    SELECT rec->>'$.pid' AS pid, rec->>'$.crdd' AS date, 'licence' AS kind, rec->>'$.lcso' AS from_party, rec->>'$.lcse' AS to_party, rec->>'$.cno' AS detail
    FROM recs WHERE task_name = 'sync.permit_record_search'
    UNION ALL
    SELECT rec->>'$.pid' AS pid, rec->>'$.ilsad' AS date, 'legal_status' AS kind, NULL AS from_party, NULL AS to_party, rec->>'$.ilst' AS detail
    FROM recs WHERE task_name = 'sync.law_status_record_search'
), dated AS (
    SELECT DISTINCT pid, CASE WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN strftime(try_strptime(date, '%Y/%m/%d %H:%M:%S'), '%Y%m%d') END AS date_key,
           kind, from_party, to_party, detail
    FROM events
)
SELECT pid, CAST(row_number() OVER (PARTITION BY pid ORDER BY date_key, kind, from_party NULLS FIRST,
                                    to_party NULLS FIRST, detail NULLS FIRST) AS INTEGER) AS seq,
       date_key, kind, from_party, to_party, detail
FROM dated WHERE pid IS NOT NULL AND date_key IS NOT NULL
