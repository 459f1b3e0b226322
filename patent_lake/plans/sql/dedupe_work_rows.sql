-- The work table with one row per key; a key is done when any copy is.
SELECT pid, pno,
       CAST(max(coalesce(patent_detail_status, 0)) AS INTEGER) AS patent_detail_status,
       CAST(max(coalesce(legal_detail_status, 0)) AS INTEGER) AS legal_detail_status,
       min(create_time) AS create_time, max(update_time) AS update_time
FROM sub_task WHERE pid IS NOT NULL AND pno IS NOT NULL GROUP BY pid, pno
