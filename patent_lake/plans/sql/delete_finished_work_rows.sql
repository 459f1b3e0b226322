-- Work rows whose catalog and legal details are not both done.
SELECT pid, pno, patent_detail_status, legal_detail_status, create_time, update_time
FROM sub_task WHERE NOT coalesce(patent_detail_status = 1 AND legal_detail_status = 1, false)
