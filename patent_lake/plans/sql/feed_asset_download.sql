-- Image tasks of the image-bearing feeds that are invalid or fail to download.
WITH tasks AS (
    SELECT doc_uid, task_name, 'pid' AS key_field, json_extract_string(doc, '$.pid') AS key_value,
           'IMGO' AS image_field_name, json_extract_string(doc, '$.IMGO') AS image_url
    FROM patent_docs
    WHERE task_name IN ('sync.patent_search', 'sync.transfer_search', 'sync.pledge_search',
                        'sync.permit_search', 'sync.law_status_search')
      AND coalesce(try(json_type(doc)) = 'OBJECT', false)
), outcome AS (
    SELECT t.*, coalesce(starts_with(t.image_url, 'http'), false) AS valid,
           s.http_status = 200 AND s.content IS NOT NULL AS ok, s.url AS found_url, s.http_status AS status
    FROM tasks t LEFT JOIN image_store s ON s.url = t.image_url
)
SELECT doc_uid, task_name, key_field, key_value, image_field_name, image_url, 0 AS down_status,
       CASE WHEN NOT valid THEN '非法的图片地址'
            WHEN found_url IS NULL THEN 'unreachable: no answer from host'
            WHEN status = 200 THEN 'empty body'
            ELSE 'HTTP ' || status END AS error_info
FROM outcome WHERE NOT valid OR NOT coalesce(ok, false)
