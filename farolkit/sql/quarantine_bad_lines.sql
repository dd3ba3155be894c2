-- Holding copies kept out of the client table, each with its first reason: a repeat of a
-- line id, a line of a superseded file, or a missing client id.
WITH numbered AS (
    SELECT line_id, extract_id, cod_cliente,
        CAST(row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) AS INTEGER) AS copy_no
    FROM holding_rows
),
reasons AS (
    SELECT line_id, copy_no, extract_id,
        CASE WHEN copy_no >= 2 THEN 'repeated_line'
             WHEN extract_id IN (SELECT replaces_extract_id FROM extract_files WHERE replaces_extract_id IS NOT NULL) THEN 'superseded_file'
             WHEN cod_cliente IS NULL OR cod_cliente IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                 '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'missing_client_id'
        END AS reason
    FROM numbered
)
SELECT * FROM reasons WHERE reason IS NOT NULL
