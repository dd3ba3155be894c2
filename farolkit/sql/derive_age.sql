-- Age in years at midnight after each line's ref_date: whole elapsed days over 365.25.
WITH dates AS (
    WITH lines AS (
        SELECT * FROM holding_rows QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) = 1
    ),
    birth_date_t AS (
        SELECT line_id, regexp_replace(dt_nascimento, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t FROM lines
    ),
    birth_date_p AS (
        SELECT line_id, t, string_split_regex(t, '[^0-9]+') AS p FROM birth_date_t
    ),
    birth_date_n AS (
        SELECT line_id, regexp_full_match(t, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') AS ok,
            TRY_CAST(CASE WHEN length(p[1]) = 4 THEN p[1] ELSE p[3] END AS INTEGER) AS y,
            TRY_CAST(p[2] AS INTEGER) AS mo,
            TRY_CAST(CASE WHEN length(p[1]) = 4 THEN p[3] ELSE p[1] END AS INTEGER) AS d,
            coalesce(TRY_CAST(p[4] AS INTEGER), 0) AS h,
            coalesce(TRY_CAST(p[5] AS INTEGER), 0) AS mi,
            coalesce(TRY_CAST(p[6] AS INTEGER), 0) AS s
        FROM birth_date_p
    ),
    birth_date AS (
        SELECT line_id,
            CASE WHEN ok AND y BETWEEN 1677 AND 2262 AND mo BETWEEN 1 AND 12
                      AND d BETWEEN 1 AND day(last_day(make_date(greatest(y, 1), greatest(least(mo, 12), 1), 1)))
                      AND h <= 23 AND mi <= 59 AND s <= 59
                 THEN make_timestamp(y, mo, d, h, mi, s) END AS v
        FROM birth_date_n
    ),
    income_date_t AS (
        SELECT line_id, regexp_replace(dt_renda, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t FROM lines
    ),
    income_date_p AS (
        SELECT line_id, t, string_split_regex(t, '[^0-9]+') AS p FROM income_date_t
    ),
    income_date_n AS (
        SELECT line_id, regexp_full_match(t, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') AS ok,
            TRY_CAST(CASE WHEN length(p[1]) = 4 THEN p[1] ELSE p[3] END AS INTEGER) AS y,
            TRY_CAST(p[2] AS INTEGER) AS mo,
            TRY_CAST(CASE WHEN length(p[1]) = 4 THEN p[3] ELSE p[1] END AS INTEGER) AS d,
            coalesce(TRY_CAST(p[4] AS INTEGER), 0) AS h,
            coalesce(TRY_CAST(p[5] AS INTEGER), 0) AS mi,
            coalesce(TRY_CAST(p[6] AS INTEGER), 0) AS s
        FROM income_date_p
    ),
    income_date AS (
        SELECT line_id,
            CASE WHEN ok AND y BETWEEN 1677 AND 2262 AND mo BETWEEN 1 AND 12
                      AND d BETWEEN 1 AND day(last_day(make_date(greatest(y, 1), greatest(least(mo, 12), 1), 1)))
                      AND h <= 23 AND mi <= 59 AND s <= 59
                 THEN make_timestamp(y, mo, d, h, mi, s) END AS v
        FROM income_date_n
    ),
    last_movement_date_t AS (
        SELECT line_id, regexp_replace(dt_ult_movimento, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t FROM lines
    ),
    last_movement_date_p AS (
        SELECT line_id, t, string_split_regex(t, '[^0-9]+') AS p FROM last_movement_date_t
    ),
    last_movement_date_n AS (
        SELECT line_id, regexp_full_match(t, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') AS ok,
            TRY_CAST(CASE WHEN length(p[1]) = 4 THEN p[1] ELSE p[3] END AS INTEGER) AS y,
            TRY_CAST(p[2] AS INTEGER) AS mo,
            TRY_CAST(CASE WHEN length(p[1]) = 4 THEN p[3] ELSE p[1] END AS INTEGER) AS d,
            coalesce(TRY_CAST(p[4] AS INTEGER), 0) AS h,
            coalesce(TRY_CAST(p[5] AS INTEGER), 0) AS mi,
            coalesce(TRY_CAST(p[6] AS INTEGER), 0) AS s
        FROM last_movement_date_p
    ),
    last_movement_date AS (
        SELECT line_id,
            CASE WHEN ok AND y BETWEEN 1677 AND 2262 AND mo BETWEEN 1 AND 12
                      AND d BETWEEN 1 AND day(last_day(make_date(greatest(y, 1), greatest(least(mo, 12), 1), 1)))
                      AND h <= 23 AND mi <= 59 AND s <= 59
                 THEN make_timestamp(y, mo, d, h, mi, s) END AS v
        FROM last_movement_date_n
    ),
    contract_start_date_t AS (
        SELECT line_id, regexp_replace(dt_inicio_contrato, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS t FROM lines
    ),
    contract_start_date_p AS (
        SELECT line_id, t, string_split_regex(t, '[^0-9]+') AS p FROM contract_start_date_t
    ),
    contract_start_date_n AS (
        SELECT line_id, regexp_full_match(t, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') AS ok,
            TRY_CAST(CASE WHEN length(p[1]) = 4 THEN p[1] ELSE p[3] END AS INTEGER) AS y,
            TRY_CAST(p[2] AS INTEGER) AS mo,
            TRY_CAST(CASE WHEN length(p[1]) = 4 THEN p[3] ELSE p[1] END AS INTEGER) AS d,
            coalesce(TRY_CAST(p[4] AS INTEGER), 0) AS h,
            coalesce(TRY_CAST(p[5] AS INTEGER), 0) AS mi,
            coalesce(TRY_CAST(p[6] AS INTEGER), 0) AS s
        FROM contract_start_date_p
    ),
    contract_start_date AS (
        SELECT line_id,
            CASE WHEN ok AND y BETWEEN 1677 AND 2262 AND mo BETWEEN 1 AND 12
                      AND d BETWEEN 1 AND day(last_day(make_date(greatest(y, 1), greatest(least(mo, 12), 1), 1)))
                      AND h <= 23 AND mi <= 59 AND s <= 59
                 THEN make_timestamp(y, mo, d, h, mi, s) END AS v
        FROM contract_start_date_n
    )
    SELECT birth_date.line_id,
        birth_date.v AS birth_date,
        income_date.v AS income_date,
        last_movement_date.v AS last_movement_date,
        contract_start_date.v AS contract_start_date
    FROM birth_date
    JOIN income_date USING (line_id)
    JOIN last_movement_date USING (line_id)
    JOIN contract_start_date USING (line_id)
)
SELECT d.line_id, d.birth_date, (date_diff('day', CAST(d.birth_date AS DATE), CAST(f.ref_date AS DATE) + 1) - CASE WHEN CAST(d.birth_date AS TIME) > TIME '00:00:00' THEN 1 ELSE 0 END) / 365.25 AS age
FROM dates d
JOIN holding_rows h ON h.line_id = d.line_id
JOIN extract_files f ON f.extract_id = h.extract_id
QUALIFY row_number() OVER (PARTITION BY d.line_id) = 1
