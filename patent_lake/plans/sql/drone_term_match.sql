-- Per warehouse row: a drone term in a title or abstract.
SELECT pid, pno, coalesce(list_bool_or(list_transform(
    ['无人驾驶飞机', '无人机', 'unmanned aerial vehicle', 'drone', '无人飞机', 'uav', 'unmanned drone',
     '不载人飞机', '无人驾驶飞行器', '无人飞行器', '无人直升机', '无人直升飞机', '无人飞行系统'],
    lambda t: coalesce(contains(lower(tic), t), false) OR coalesce(contains(lower(tie), t), false)
      OR coalesce(contains(lower(tio), t), false) OR coalesce(contains(lower(abso), t), false)
      OR coalesce(contains(lower(abse), t), false) OR coalesce(contains(lower(absc), t), false))), false) AS matched
FROM ods_patent
