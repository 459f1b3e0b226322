-- Work keys still pending per detail endpoint and month of creation.
WITH k AS (
    SELECT pid, pno, max(coalesce(patent_detail_status, 0)) AS p, max(coalesce(legal_detail_status, 0)) AS l,
           min(create_time) AS created
    FROM sub_task WHERE pid IS NOT NULL AND pno IS NOT NULL GROUP BY pid, pno
), pend AS (
    SELECT 'catalog' AS endpoint, strftime(created, '%Y-%m') AS month FROM k WHERE p = 0
    UNION ALL
    SELECT 'law', strftime(created, '%Y-%m') FROM k WHERE l = 0
)
SELECT endpoint, month, count(*) AS pending_keys FROM pend GROUP BY ALL
