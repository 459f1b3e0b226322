-- One image task message per document of the image-bearing feeds.
SELECT doc_uid,
       CAST(json_object('taskName', task_name, 'keyField', 'pid', 'keyValue', json_extract_string(doc, '$.pid'),
                        'imageFieldName', 'IMGO', 'imageUrl', json_extract_string(doc, '$.IMGO')) AS VARCHAR) AS value
FROM patent_docs
WHERE task_name IN ('sync.patent_search', 'sync.transfer_search', 'sync.pledge_search',
                    'sync.permit_search', 'sync.law_status_search')
  AND coalesce(try(json_type(doc)) = 'OBJECT', false)
