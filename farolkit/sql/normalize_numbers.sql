-- Decimal-point numbers of each distinct holding line; a missing largest delay is 0.
WITH lines AS (
    SELECT * FROM holding_rows QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) = 1
),
trimmed AS (
    SELECT line_id,
        regexp_replace(vl_renda, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS income,
        regexp_replace(maior_atraso_dias, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS delay,
        regexp_replace(potencial_pct, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS potential,
        regexp_replace(saldo_medio, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS balance
    FROM lines
),
parsed AS (
    SELECT line_id,
        CASE WHEN regexp_full_match(income, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(income AS DOUBLE) END AS income,
        CASE WHEN regexp_full_match(delay, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(delay AS DOUBLE) END AS delay,
        CASE WHEN regexp_full_match(potential, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(potential AS DOUBLE) END AS potential,
        CASE WHEN regexp_full_match(balance, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(balance AS DOUBLE) END AS balance
    FROM trimmed
)
SELECT line_id,
    CASE WHEN isfinite(income) THEN income END AS income_value,
    coalesce(CASE WHEN isfinite(delay) THEN delay END, 0.0) AS max_delay_days,
    CASE WHEN isfinite(potential) THEN potential END AS potential_pct,
    CASE WHEN isfinite(balance) THEN balance END AS avg_balance
FROM parsed
