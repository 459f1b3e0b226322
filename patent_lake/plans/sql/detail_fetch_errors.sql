-- Detail answers that failed or cannot be read.
SELECT resp_uid, endpoint, pid, http_status,
       CASE WHEN NOT (http_status BETWEEN 200 AND 299) THEN 'http_status' ELSE 'unreadable_body' END AS reason
FROM detail_responses
WHERE NOT (http_status BETWEEN 200 AND 299)
   OR NOT (coalesce(try(json_type(body)) = 'OBJECT', false)
           AND coalesce(try(json_type(body, '$.context.records')) = 'ARRAY', false))
