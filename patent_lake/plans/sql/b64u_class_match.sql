-- Per warehouse row: an IPC code starting with B64U.
SELECT pid, pno,
       coalesce(list_bool_or(list_transform(string_split(ipc, ';'),
           lambda c: starts_with(upper(regexp_replace(c, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'B64U'))), false) AS matched
FROM ods_patent
