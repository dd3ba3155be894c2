-- (file, client, product) held by two or more distinct line ids of effective row files,
-- missing values grouped together.
WITH files AS (
    SELECT extract_id FROM extract_files
    WHERE delivery = 'rows'
      AND extract_id NOT IN (SELECT replaces_extract_id FROM extract_files WHERE replaces_extract_id IS NOT NULL)
),
lines AS (
    SELECT h.line_id, h.extract_id, h.line_no,
        CASE WHEN h.cod_cliente IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
             '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.cod_cliente END AS client_id,
        CASE WHEN h.produto IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
             '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.produto END AS product_name
    FROM holding_rows h JOIN files f ON f.extract_id = h.extract_id
    QUALIFY row_number() OVER (PARTITION BY h.line_id) = 1
)
SELECT extract_id, client_id, product_name, CAST(count(*) AS BIGINT) AS lines,
    list_sort(list(CAST(line_no AS BIGINT))) AS line_nos
FROM lines
GROUP BY ALL
HAVING count(*) >= 2
