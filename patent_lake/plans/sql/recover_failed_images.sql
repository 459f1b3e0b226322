-- Images that only ever failed, with what the captured answers give for them now.
WITH retried AS (
    SELECT task_name, key_value, image_url FROM asset_ledger
    WHERE starts_with(image_url, 'http')
    GROUP BY ALL HAVING bool_or(down_status = 0) AND NOT coalesce(bool_or(down_status = 1), false)
), answered AS (
    SELECT r.*, url, http_status, CASE WHEN http_status = 200 THEN content END AS bytes
    FROM retried r LEFT JOIN image_store ON url = image_url
)
SELECT task_name, key_value, image_url, CAST(bytes IS NOT NULL AS INTEGER) AS down_status,
       CASE WHEN bytes IS NOT NULL THEN NULL
            WHEN url IS NULL THEN 'unreachable: no answer from host'
            WHEN http_status = 200 THEN 'empty body'
            ELSE 'HTTP ' || http_status END AS error_info,
       octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256
FROM answered
