-- The full drone topic search over the warehouse, filed on or after the main cursor.
WITH f AS (
    SELECT pid, pno, ipc, ad, [lower(tic), lower(tie), lower(tio), lower(abso), lower(abse), lower(absc)] AS fields
    FROM ods_patent
), m AS (
    SELECT pid, pno, ad,
        coalesce(list_bool_or(list_transform(
            ['无人驾驶飞机', '无人机', 'unmanned aerial vehicle', 'drone', '无人飞机', 'uav', 'unmanned drone',
             '不载人飞机', '无人驾驶飞行器', '无人飞行器', '无人直升机', '无人直升飞机', '无人飞行系统'],
            lambda t: list_bool_or(list_transform(fields, lambda x: coalesce(contains(x, t), false))))), false) AS a,
        coalesce(list_bool_or(list_transform(['无人', '不载人'], lambda t: list_bool_or(list_transform(fields, lambda x: coalesce(contains(x, t), false))))), false)
        AND coalesce(list_bool_or(list_transform(['飞机', '飞行系统', '飞行器', '直升机', '直升飞机', '航空器', '航空装备'],
            lambda t: list_bool_or(list_transform(fields, lambda x: coalesce(contains(x, t), false))))), false) AS b,
        coalesce(list_bool_or(list_transform(string_split(ipc, ';'),
            lambda c: starts_with(upper(regexp_replace(c, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'B64U'))), false) AS c
    FROM f
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(ad, '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                   THEN strftime(try_strptime(ad, '%Y/%m/%d %H:%M:%S'), '%Y%m%d') END AS date_key
    FROM m
)
SELECT pid, pno, date_key FROM dated
WHERE (a OR b OR c)
  AND date_key >= (SELECT max(max_dt) FROM sync_task WHERE task_name = 'sync.patent_search')
