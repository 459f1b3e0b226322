-- Per landed run, the day before it started as yyyyMMdd.
SELECT run_id, min(fetched_at) AS started_at,
       strftime(CAST(min(fetched_at) AS DATE) - INTERVAL 1 DAY, '%Y%m%d') AS prev_day_key
FROM search_pages GROUP BY run_id
