-- One download outcome per decodable image task message.
WITH m AS (
    SELECT msg_offset, json_extract_string(value, '$.taskName') AS task_name,
           json_extract_string(value, '$.keyField') AS key_field, json_extract_string(value, '$.keyValue') AS key_value,
           json_extract_string(value, '$.imageFieldName') AS image_field_name,
           json_extract_string(value, '$.imageUrl') AS image_url
    FROM asset_messages WHERE coalesce(try(json_type(value)) = 'OBJECT', false)
), o AS (
    SELECT m.*, coalesce(starts_with(m.image_url, 'http'), false) AS valid,
           coalesce(s.http_status = 200 AND s.content IS NOT NULL, false) AS ok, s.content,
           s.url AS found_url, s.http_status AS status
    FROM m LEFT JOIN image_store s ON s.url = m.image_url
)
SELECT msg_offset, task_name, key_field, key_value, image_field_name, image_url,
       CASE WHEN valid AND ok THEN 1 ELSE 0 END AS down_status,
       CASE WHEN NOT valid THEN '非法的图片地址' WHEN ok THEN NULL
            WHEN found_url IS NULL THEN 'unreachable: no answer from host'
            WHEN status = 200 THEN 'empty body'
            ELSE 'HTTP ' || status END AS error_info,
       CASE WHEN valid AND ok THEN octet_length(content) END AS n_bytes,
       CASE WHEN valid AND ok THEN sha256(content) END AS sha256
FROM o
