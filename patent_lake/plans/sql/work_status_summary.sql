-- Work keys per combination of the two detail flags.
WITH k AS (
    SELECT pid, pno, CAST(max(coalesce(patent_detail_status, 0)) AS INTEGER) AS patent_detail_status,
           CAST(max(coalesce(legal_detail_status, 0)) AS INTEGER) AS legal_detail_status
    FROM sub_task WHERE pid IS NOT NULL AND pno IS NOT NULL GROUP BY pid, pno
)
SELECT patent_detail_status, legal_detail_status, count(*) AS keys FROM k GROUP BY ALL
