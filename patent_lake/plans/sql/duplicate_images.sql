-- Byte-identical images held by two or more URLs.
WITH ok AS (
    SELECT url, sha256(content) AS sha256, octet_length(content) AS n_bytes
    FROM image_store WHERE http_status = 200 AND content IS NOT NULL
)
SELECT sha256, max(n_bytes) AS n_bytes, count(DISTINCT url) AS urls, min(url COLLATE "C") AS first_url
FROM ok GROUP BY sha256 HAVING count(DISTINCT url) >= 2
