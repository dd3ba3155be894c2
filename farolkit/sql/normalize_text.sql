-- Text fields of each distinct holding line: the value as written, or NULL for a
-- missing-value token; no trimming or case change.
WITH lines AS (
    SELECT * FROM holding_rows QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) = 1
),
na AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS token
)
SELECT
    line_id,
    CASE WHEN cod_cliente IN (SELECT token FROM na) THEN NULL ELSE cod_cliente END AS client_id,
    CASE WHEN nome_cliente IN (SELECT token FROM na) THEN NULL ELSE nome_cliente END AS client_name,
    CASE WHEN vinculo IN (SELECT token FROM na) THEN NULL ELSE vinculo END AS employment_link,
    CASE WHEN tipo_conta IN (SELECT token FROM na) THEN NULL ELSE tipo_conta END AS account_type,
    CASE WHEN escore IN (SELECT token FROM na) THEN NULL ELSE escore END AS score_band,
    CASE WHEN estagio_final IN (SELECT token FROM na) THEN NULL ELSE estagio_final END AS final_stage,
    CASE WHEN carteira IN (SELECT token FROM na) THEN NULL ELSE carteira END AS portfolio,
    CASE WHEN produto IN (SELECT token FROM na) THEN NULL ELSE produto END AS product_name
FROM lines
