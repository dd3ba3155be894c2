-- Client id spellings of one branch and month that agree once surrounding white space
-- and leading zeros are removed (all zeros read as '0').
WITH files AS (
    SELECT extract_id, branch_code, ref_date FROM extract_files
    WHERE delivery = 'rows'
      AND extract_id NOT IN (SELECT replaces_extract_id FROM extract_files WHERE replaces_extract_id IS NOT NULL)
),
lines AS (
    SELECT h.line_id, f.branch_code, f.ref_date,
        CASE WHEN h.cod_cliente IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
             '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.cod_cliente END AS client_id
    FROM holding_rows h JOIN files f ON f.extract_id = h.extract_id
    QUALIFY row_number() OVER (PARTITION BY h.line_id) = 1
),
canon AS (
    SELECT *, regexp_replace(client_id, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS trimmed FROM lines WHERE client_id IS NOT NULL
)
SELECT branch_code, ref_date,
    CASE WHEN trimmed <> '' AND ltrim(trimmed, '0') = '' THEN '0' ELSE ltrim(trimmed, '0') END AS canonical,
    list_sort(list(DISTINCT client_id)) AS variants,
    CAST(count(*) AS BIGINT) AS lines
FROM canon
GROUP BY ALL
HAVING count(DISTINCT client_id) >= 2
