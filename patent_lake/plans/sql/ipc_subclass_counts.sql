-- Warehouse patents per IPC subclass (first four characters of each code).
WITH codes AS (
    SELECT DISTINCT rid, pid, upper(left(regexp_replace(c, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 4)) AS subclass
    FROM (SELECT row_number() OVER () AS rid, pid, unnest(string_split(ipc, ';')) AS c FROM ods_patent)
    WHERE regexp_replace(c, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> ''
)
SELECT subclass, count(DISTINCT pid) AS patents, count(*) AS rows FROM codes GROUP BY subclass
