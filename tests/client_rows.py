"""Enriched client rows for tests, from the few columns that a test cares about."""

import datetime as dt

SCHEMA = (
    "branch_code string, ref_date date, client_id string, client_name string, birth_date timestamp_ntz, age double, "
    "income_value double, income_date timestamp_ntz, months_since_income_update double, employment_link string, "
    "last_movement_date timestamp_ntz, months_since_movement double, account_type string, has_restrictive boolean, "
    "is_in_loss boolean, score_band string, final_stage string, max_delay_days double, has_valid_contact boolean, "
    "agency_is_main boolean, portfolio string, potential_pct double, avg_balance double, products_count bigint, "
    "products_list array<string>, farol string, farol_motivos array<string>, is_encarteiravel boolean, "
    "is_impedido boolean, credit_eligible boolean, credit_priority_score double"
)
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]
DECEMBER = dt.date(2024, 12, 31)


def client_rows(spark, *rows, **shared):
    """A row for each dict; columns that neither it nor `shared` names are null."""
    usual = {"branch_code": "0001", "ref_date": DECEMBER, **shared}
    return spark.createDataFrame([tuple({**usual, **row}.get(c) for c in COLUMNS) for row in rows], SCHEMA)


def told(df, *columns):
    """The rows as tuples in their order."""
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
