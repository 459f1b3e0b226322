-- Per warehouse row: an 'unmanned' term and an 'aircraft' term in titles or abstracts.
WITH f AS (
    SELECT pid, pno, [lower(tic), lower(tie), lower(tio), lower(abso), lower(abse), lower(absc)] AS fields FROM ods_patent
)
SELECT pid, pno,
       coalesce(list_bool_or(list_transform(['无人', '不载人'], lambda t: list_bool_or(list_transform(fields, lambda x: coalesce(contains(x, t), false))))), false)
   AND coalesce(list_bool_or(list_transform(['飞机', '飞行系统', '飞行器', '直升机', '直升飞机', '航空器', '航空装备'],
                 lambda t: list_bool_or(list_transform(fields, lambda x: coalesce(contains(x, t), false))))), false) AS matched
FROM f
