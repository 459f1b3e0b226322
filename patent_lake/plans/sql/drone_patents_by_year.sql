-- Drone-topic warehouse rows per application year and patent type.
WITH f AS (
    SELECT pdt, ipc, ad, [lower(tic), lower(tie), lower(tio), lower(abso), lower(abse), lower(absc)] AS fields
    FROM ods_patent
), m AS (
    SELECT pdt, ad,
        coalesce(list_bool_or(list_transform(
            ['无人驾驶飞机', '无人机', 'unmanned aerial vehicle', 'drone', '无人飞机', 'uav', 'unmanned drone',
             '不载人飞机', '无人驾驶飞行器', '无人飞行器', '无人直升机', '无人直升飞机', '无人飞行系统'],
            lambda t: list_bool_or(list_transform(fields, lambda x: coalesce(contains(x, t), false))))), false)
        OR (coalesce(list_bool_or(list_transform(['无人', '不载人'], lambda t: list_bool_or(list_transform(fields, lambda x: coalesce(contains(x, t), false))))), false)
            AND coalesce(list_bool_or(list_transform(['飞机', '飞行系统', '飞行器', '直升机', '直升飞机', '航空器', '航空装备'],
                lambda t: list_bool_or(list_transform(fields, lambda x: coalesce(contains(x, t), false))))), false))
        OR coalesce(list_bool_or(list_transform(string_split(ipc, ';'),
            lambda c: starts_with(upper(regexp_replace(c, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'B64U'))), false) AS hit
    FROM f
)
SELECT CAST(CASE WHEN regexp_full_match(ad, '[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 THEN year(try_strptime(ad, '%Y/%m/%d %H:%M:%S')) END AS INTEGER) AS year,
       pdt, count(*) AS patents
FROM m WHERE hit GROUP BY ALL
