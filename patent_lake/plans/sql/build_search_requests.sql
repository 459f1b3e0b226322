-- First-page search request of each feed's next run, from its stored cursor.
WITH topics AS (
    SELECT task_name,
           max(left(params['express'], length(params['express']) - length(split_part(params['express'], ' AND (', -1)) - 6)) AS topic
    FROM search_pages WHERE contains(params['express'], ' AND (') GROUP BY task_name
), feeds(task_name, endpoint) AS (VALUES
    ('sync.patent_search', '/api/patent/search/expression'),
    ('sync.transfer_search', '/api/patent/transferSearch/expression'),
    ('sync.transfer_record_search', '/api/patent/transferRecordSearch/expression'),
    ('sync.pledge_search', '/api/patent/pledgeSearch/expression'),
    ('sync.pledge_record_search', '/api/patent/pledgeRecordSearch/expression'),
    ('sync.permit_search', '/api/patent/permitSearch/expression'),
    ('sync.permit_record_search', '/api/patent/permitRecordSearch/expression'),
    ('sync.law_status_search', '/api/patent/lawStatusSearch/expression'),
    ('sync.law_status_record_search', '/api/patent/lawStatusRecordSearch/expression')
)
SELECT s.task_name, f.endpoint,
       map_from_entries(list_concat(
           [('express', t.topic || ' AND (' || s.inc_cn || '>=' || s.max_dt || ')'),
            ('page', '1'), ('page_row', '50'), ('sort_column', '+' || upper(s.inc_col))],
           CASE WHEN s.task_name = 'sync.patent_search' THEN [('exactSearch', '1')] ELSE [] END)) AS params
FROM sync_task s LEFT JOIN topics t USING (task_name) LEFT JOIN feeds f USING (task_name)
