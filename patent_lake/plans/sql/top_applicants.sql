-- The twenty applicants with the most distinct warehouse patents.
WITH apps AS (
    SELECT pid, regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS applicant
    FROM (SELECT pid, unnest(string_split(apo, ';')) AS raw FROM ods_patent)
), counts AS (
    SELECT applicant, count(DISTINCT pid) AS patents FROM apps WHERE applicant <> '' GROUP BY applicant
)
SELECT CAST(row_number() OVER (ORDER BY patents DESC, applicant COLLATE "C") AS INTEGER) AS rank, applicant, patents
FROM counts ORDER BY patents DESC, applicant COLLATE "C" LIMIT 20
