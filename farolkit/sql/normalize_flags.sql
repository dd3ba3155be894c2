-- Yes/no flags of each distinct holding line: false for missing, blank, NA tokens,
-- numeric zero and no-words; true otherwise.
WITH lines AS (
    SELECT * FROM holding_rows QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) = 1
),
trimmed AS (
    SELECT line_id,
        regexp_replace(fl_restricao, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS r,
        regexp_replace(fl_prejuizo, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS l,
        regexp_replace(fl_contato_valido, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS c,
        regexp_replace(fl_conta_principal, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS m
    FROM lines
),
falsy AS (
    SELECT line_id,
        coalesce(r IS NULL OR r IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            OR (regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(r AS DOUBLE) = 0)
            OR lower(r) IN ('false', 'f', 'n', 'no', 'nao', 'não'), true) AS r,
        coalesce(l IS NULL OR l IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            OR (regexp_full_match(l, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(l AS DOUBLE) = 0)
            OR lower(l) IN ('false', 'f', 'n', 'no', 'nao', 'não'), true) AS l,
        coalesce(c IS NULL OR c IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            OR (regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(c AS DOUBLE) = 0)
            OR lower(c) IN ('false', 'f', 'n', 'no', 'nao', 'não'), true) AS c,
        coalesce(m IS NULL OR m IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            OR (regexp_full_match(m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(m AS DOUBLE) = 0)
            OR lower(m) IN ('false', 'f', 'n', 'no', 'nao', 'não'), true) AS m
    FROM trimmed
)
SELECT line_id, NOT r AS has_restrictive_flag, NOT l AS is_in_loss_flag, NOT c AS has_valid_contact, NOT m AS agency_is_main
FROM falsy
