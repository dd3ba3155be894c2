-- Enriched client rows of the row-delivered effective files (uploads left out): typing,
-- roll-up by (branch_code, ref_date, client_id), class with reasons, eligibility and
-- priority score at midnight after each month end, minimum wage 1412.
WITH files AS (
    SELECT extract_id, branch_code, ref_date FROM extract_files
    WHERE delivery = 'rows'
      AND extract_id NOT IN (SELECT replaces_extract_id FROM extract_files WHERE replaces_extract_id IS NOT NULL)
),
dates AS (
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
),
lines AS (
    SELECT h.line_id, h.extract_id, h.line_no, f.branch_code, f.ref_date,
        CASE WHEN h.cod_cliente IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.cod_cliente END AS client_id,
        CASE WHEN h.nome_cliente IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.nome_cliente END AS client_name,
        CASE WHEN h.vinculo IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.vinculo END AS employment_link,
        CASE WHEN h.tipo_conta IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.tipo_conta END AS account_type,
        CASE WHEN h.escore IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.escore END AS score_band,
        CASE WHEN h.estagio_final IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.estagio_final END AS final_stage,
        CASE WHEN h.carteira IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.carteira END AS portfolio,
        CASE WHEN h.produto IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE h.produto END AS product_name,
        CASE WHEN regexp_full_match(regexp_replace(h.vl_renda, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(h.vl_renda, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(h.vl_renda, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS income_value,
        coalesce(CASE WHEN regexp_full_match(regexp_replace(h.maior_atraso_dias, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(h.maior_atraso_dias, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(h.maior_atraso_dias, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS max_delay_days,
        CASE WHEN regexp_full_match(regexp_replace(h.potencial_pct, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(h.potencial_pct, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(h.potencial_pct, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS potential_pct,
        CASE WHEN regexp_full_match(regexp_replace(h.saldo_medio, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(h.saldo_medio, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(h.saldo_medio, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS avg_balance,
        NOT coalesce(regexp_replace(h.fl_restricao, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(h.fl_restricao, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR (regexp_full_match(regexp_replace(h.fl_restricao, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(h.fl_restricao, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) = 0) OR lower(regexp_replace(h.fl_restricao, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) IN ('false', 'f', 'n', 'no', 'nao', 'não'), true) AS has_restrictive_flag,
        NOT coalesce(regexp_replace(h.fl_prejuizo, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(h.fl_prejuizo, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR (regexp_full_match(regexp_replace(h.fl_prejuizo, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(h.fl_prejuizo, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) = 0) OR lower(regexp_replace(h.fl_prejuizo, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) IN ('false', 'f', 'n', 'no', 'nao', 'não'), true) AS is_in_loss_flag,
        NOT coalesce(regexp_replace(h.fl_contato_valido, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(h.fl_contato_valido, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR (regexp_full_match(regexp_replace(h.fl_contato_valido, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(h.fl_contato_valido, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) = 0) OR lower(regexp_replace(h.fl_contato_valido, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) IN ('false', 'f', 'n', 'no', 'nao', 'não'), true) AS has_valid_contact,
        NOT coalesce(regexp_replace(h.fl_conta_principal, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(h.fl_conta_principal, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR (regexp_full_match(regexp_replace(h.fl_conta_principal, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(h.fl_conta_principal, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) = 0) OR lower(regexp_replace(h.fl_conta_principal, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) IN ('false', 'f', 'n', 'no', 'nao', 'não'), true) AS agency_is_main,
        d.birth_date, d.income_date, d.last_movement_date
    FROM holding_rows h
    JOIN files f ON f.extract_id = h.extract_id
    JOIN dates d ON d.line_id = h.line_id
    QUALIFY row_number() OVER (PARTITION BY h.line_id) = 1
),
derived AS (
    SELECT *,
        (date_diff('day', CAST(birth_date AS DATE), CAST(ref_date AS DATE) + 1) - CASE WHEN CAST(birth_date AS TIME) > TIME '00:00:00' THEN 1 ELSE 0 END) / 365.25 AS age,
        (date_diff('day', CAST(last_movement_date AS DATE), CAST(ref_date AS DATE) + 1) - CASE WHEN CAST(last_movement_date AS TIME) > TIME '00:00:00' THEN 1 ELSE 0 END) / 30.4375 AS months_since_movement,
        (date_diff('day', CAST(income_date AS DATE), CAST(ref_date AS DATE) + 1) - CASE WHEN CAST(income_date AS TIME) > TIME '00:00:00' THEN 1 ELSE 0 END) / 30.4375 AS months_since_income_update
    FROM lines
),
clients AS (
    SELECT branch_code, ref_date, client_id,
        first(client_name ORDER BY extract_id, line_no) AS client_name,
        first(birth_date ORDER BY extract_id, line_no) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
        first(age ORDER BY extract_id, line_no) FILTER (WHERE birth_date IS NOT NULL) AS age,
        first(income_value ORDER BY extract_id, line_no) FILTER (WHERE income_value IS NOT NULL) AS income_value,
        first(income_date ORDER BY extract_id, line_no) FILTER (WHERE income_date IS NOT NULL) AS income_date,
        min(months_since_income_update) AS months_since_income_update,
        first(employment_link ORDER BY extract_id, line_no) AS employment_link,
        max(last_movement_date) AS last_movement_date,
        min(months_since_movement) AS months_since_movement,
        first(account_type ORDER BY extract_id, line_no) AS account_type,
        bool_or(has_restrictive_flag) AS has_restrictive,
        bool_or(is_in_loss_flag) AS is_in_loss,
        first(score_band ORDER BY extract_id, line_no) AS score_band,
        first(final_stage ORDER BY extract_id, line_no) AS final_stage,
        max(max_delay_days) AS max_delay_days,
        bool_or(has_valid_contact) AS has_valid_contact,
        bool_or(agency_is_main) AS agency_is_main,
        first(portfolio ORDER BY extract_id, line_no) AS portfolio,
        first(potential_pct ORDER BY extract_id, line_no) FILTER (WHERE potential_pct IS NOT NULL) AS potential_pct,
        first(avg_balance ORDER BY extract_id, line_no) FILTER (WHERE avg_balance IS NOT NULL) AS avg_balance,
        CAST(count(DISTINCT coalesce(product_name, '')) AS BIGINT) AS products_count,
        coalesce(list_sort(list(DISTINCT product_name) FILTER (WHERE product_name <> '' AND lower(product_name) <> 'nan')), []) AS products_list
    FROM derived
    GROUP BY branch_code, ref_date, client_id
),
bands AS (
    SELECT *,
        upper(regexp_replace(score_band, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS band,
        regexp_replace(final_stage, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS stage
    FROM clients
),
readings AS (
    SELECT *,
        TRY_CAST(nullif(regexp_extract(band, '^N[\s\v\x{85}\p{Z}]*([+-]?[0-9]+)$', 1), '') AS INTEGER) AS score_strict,
        CASE WHEN regexp_full_match(regexp_replace(replace(band, 'N', ''), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(replace(band, 'N', ''), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(replace(band, 'N', ''), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS score_lenient
    FROM bands
),
reasons AS (
    SELECT *,
        list_filter([
            CASE WHEN months_since_movement > 18 THEN 'Movimentação > 18m (Perdido)' END,
            CASE WHEN is_in_loss THEN 'Em prejuízo' END,
            CASE WHEN has_restrictive THEN 'Restrição impeditiva' END,
            CASE WHEN age > 75 AND income_value < 10000 AND avg_balance < 50000 THEN 'PF > 75a com renda < 10k e aplicações < 50k' END
        ], lambda x: x IS NOT NULL) AS blocks,
        list_filter([
            CASE WHEN months_since_movement > 6 AND months_since_movement <= 18 THEN 'Movimentação 6-18m (Inativo)'
                 WHEN months_since_movement IS NULL OR months_since_movement > 18 THEN 'Sem movimento recente (não ativo)' END,
            CASE WHEN NOT coalesce(contains(lower(account_type), 'corrente'), false) THEN 'Não correntista (ex: poupança)' END,
            CASE WHEN NOT coalesce(months_since_income_update <= 48, false) THEN 'Renda desatualizada (> 4 anos)' END,
            CASE WHEN NOT coalesce(income_value > 1412.0, false) THEN 'Renda <= 1 salário mínimo' END,
            CASE WHEN NOT coalesce(score_strict BETWEEN 1 AND 4, false) THEN 'Escore fora de N01-N04' END,
            CASE WHEN NOT coalesce(stage IN ('01', '1', '02', '2'), false) THEN 'Estágio final fora 01-02' END,
            CASE WHEN coalesce(max_delay_days >= 60, false) THEN 'Atraso >= 60 dias' END,
            CASE WHEN NOT coalesce(has_valid_contact, false) THEN 'Sem contato válido' END,
            CASE WHEN NOT coalesce(agency_is_main, false) THEN 'Conta principal fora da agência' END
        ], lambda x: x IS NOT NULL) AS fails
    FROM readings
),
classed AS (
    SELECT *,
        CASE WHEN len(blocks) > 0 THEN 'Cinza' WHEN len(fails) > 0 THEN 'Vermelho' ELSE 'Verde' END AS farol,
        CASE WHEN len(blocks) > 0 THEN blocks WHEN len(fails) > 0 THEN fails ELSE ['Encarteirável (cumpre premissas)'] END AS farol_motivos
    FROM reasons
),
points AS (
    SELECT *,
        CASE WHEN score_lenient IN (1, 2) THEN 30.0 WHEN score_lenient IN (3, 4) THEN 22.0
             WHEN score_lenient IN (5, 6) THEN 12.0 WHEN score_lenient IN (7, 8, 9) THEN 5.0 ELSE 8.0 END AS risk_pts,
        CASE WHEN stage IN ('01', '1') THEN 15.0 WHEN stage IN ('02', '2') THEN 10.0 ELSE 3.0 END AS stage_pts,
        least(greatest((coalesce(income_value, 0.0) / CAST(14120 AS DOUBLE)) * 20.0, 0.0), 20.0) AS income_pts,
        CASE WHEN coalesce(regexp_matches(lower(employment_link), 'ativo|clt|servidor|aposent'), false) THEN 10.0 ELSE 6.0 END AS link_pts,
        least(greatest(20.0 - coalesce(months_since_movement, 999.0) * 3.0, 0.0), 20.0) AS recency_pts,
        CASE WHEN max_delay_days = 0 THEN 15.0 WHEN max_delay_days > 0 AND max_delay_days <= 15 THEN 10.0
             WHEN max_delay_days > 15 AND max_delay_days <= 30 THEN 6.0 WHEN max_delay_days > 30 AND max_delay_days < 60 THEN 2.0
             ELSE 0.0 END AS delay_pts,
        least(greatest(coalesce(potential_pct, 0.0) / 10.0, 0.0), 10.0) AS potential_pts,
        least(greatest(8.0 - CAST(products_count AS DOUBLE), 0.0), 8.0) AS gap_pts
    FROM classed
),
scored AS (
    SELECT *,
        risk_pts + stage_pts + income_pts + link_pts + recency_pts + delay_pts + potential_pts + gap_pts AS total
    FROM points
)
SELECT branch_code, ref_date, client_id, client_name, birth_date, age, income_value, income_date,
    months_since_income_update, employment_link, last_movement_date, months_since_movement, account_type,
    has_restrictive, is_in_loss, score_band, final_stage, max_delay_days, has_valid_contact, agency_is_main,
    portfolio, potential_pct, avg_balance, products_count, products_list, farol, farol_motivos,
    farol = 'Verde' AS is_encarteiravel, farol = 'Cinza' AS is_impedido,
    farol = 'Verde' AND NOT has_restrictive AND NOT is_in_loss AND max_delay_days < 60
        AND coalesce(months_since_income_update, 10000) <= 48 AND coalesce(months_since_movement, 10000) <= 6
        AND has_valid_contact AS credit_eligible,
    least(greatest(
        CASE WHEN is_in_loss THEN (CASE WHEN has_restrictive THEN total * 0.3 ELSE total END) * 0.1
             ELSE (CASE WHEN has_restrictive THEN total * 0.3 ELSE total END) END, 0.0), 100.0) AS credit_priority_score
FROM scored
