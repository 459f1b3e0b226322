-- Downloads with a well-formed URL that only ever failed.
SELECT task_name, key_value, image_url,
       count(*) FILTER (WHERE down_status = 0) AS failures,
       max(update_time) FILTER (WHERE down_status = 0) AS last_failed_at
FROM asset_ledger
WHERE image_url IS NOT NULL AND starts_with(image_url, 'http')
GROUP BY task_name, key_value, image_url
HAVING count(*) FILTER (WHERE down_status = 0) > 0 AND count(*) FILTER (WHERE down_status = 1) = 0
