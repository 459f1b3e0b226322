-- Per feed: ledger rows, failures, invalid addresses and distinct failing keys.
SELECT task_name, count(*) AS rows,
       count(*) FILTER (WHERE down_status = 0) AS failures,
       count(*) FILTER (WHERE error_info = '非法的图片地址') AS invalid_urls,
       count(DISTINCT key_value) FILTER (WHERE down_status = 0) AS failed_keys
FROM asset_ledger GROUP BY task_name
