-- Each applicant's warehouse rows by patent type.
WITH apps AS (
    SELECT DISTINCT rid, pdt, applicant FROM (
        SELECT row_number() OVER () AS rid, pdt,
               unnest(string_split(apo, ';')) AS raw FROM ods_patent)
        , LATERAL (SELECT regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS applicant)
    WHERE applicant <> ''
)
SELECT applicant, count(*) AS patents,
       count(*) FILTER (WHERE pdt = '1') AS inventions,
       count(*) FILTER (WHERE pdt = '2') AS utility_models,
       count(*) FILTER (WHERE pdt = '3') AS designs
FROM apps GROUP BY applicant
