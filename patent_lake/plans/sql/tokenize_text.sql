-- English titles split into white-space separated tokens.
WITH t AS (
    SELECT pid, pno, list_filter(string_split_regex(tie, '[\s\p{Z}\x{85}]+'), lambda w: w <> '') AS words FROM ods_patent
)
SELECT pid, pno, CAST(g.i - 1 AS INTEGER) AS pos, words[g.i] AS word, 1 AS n
FROM t, generate_series(1, len(words)) AS g(i)
WHERE len(words) > 0
