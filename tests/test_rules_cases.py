"""Boundary cases of the class rules and the priority score, one client each.

Each client is the base line below with a few fields changed; lines go through the same
typing, roll-up and enrichment as extract lines do.  The reference instant is
2024-07-01 00:00 and the minimum wage 1412.  The client and all its values are made up
for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from client_rows import client_rows, told
from farolkit import constants as K
from farolkit.constants import LINE_FIELDS
from farolkit.operators.normalize import derive_age, derive_recency, type_lines
from farolkit.operators.rollup import client_rollup
from farolkit.operators.scoring import credit_eligibility
from farolkit.plans.portfolio import enrich

AS_OF = dt.datetime(2024, 7, 1)

BASE = {
    "client_name": "Ana Maria Souza", "birth_date": "01/07/1984", "income_value": "7060",
    "income_date": "01/01/2024", "employment_link": "Autônomo", "last_movement_date": "01/07/2024",
    "account_type": "Conta Corrente", "has_restrictive_flag": "0", "is_in_loss_flag": "0",
    "score_band": "N03", "final_stage": "02", "max_delay_days": "0", "has_valid_contact": "1",
    "agency_is_main": "1", "portfolio": "A", "potential_pct": "50", "avg_balance": "20000", "product_name": "Cartão",
}

REASONS = {
    "B1": K.BLOCK_LOST, "B2": K.BLOCK_LOSS, "B3": K.BLOCK_RESTRICTION, "B4": K.BLOCK_ELDERLY,
    "V1a": K.FAIL_INACTIVE, "V1b": K.FAIL_NO_MOVEMENT, "V2": K.FAIL_NOT_CURRENT_ACCOUNT, "V3": K.FAIL_STALE_INCOME,
    "V4": K.FAIL_LOW_INCOME, "V5": K.FAIL_SCORE_BAND, "V6": K.FAIL_STAGE, "V7": K.FAIL_DELAY, "V8": K.FAIL_CONTACT,
    "V9": K.FAIL_MAIN_BRANCH,
}


def days(n):
    """The date n days before the reference instant, written day first."""
    return (AS_OF - dt.timedelta(days=n)).strftime("%d/%m/%Y")


CASES = [
    ({}, "Verde", [], 95),
    ({"last_movement_date": days(182)}, "Verde", [], 77.0616),
    ({"last_movement_date": days(183)}, "Vermelho", ["V1a"], 76.9630),
    ({"last_movement_date": days(547)}, "Vermelho", ["V1a"], 75),
    ({"last_movement_date": days(548)}, "Cinza", ["B1"], 75),
    ({"last_movement_date": "NULL"}, "Vermelho", ["V1b"], 75),
    ({"last_movement_date": days(-10)}, "Verde", [], 95),
    ({"is_in_loss_flag": "1"}, "Cinza", ["B2"], 9.5),
    ({"has_restrictive_flag": "1"}, "Cinza", ["B3"], 28.5),
    ({"last_movement_date": days(548), "is_in_loss_flag": "1", "has_restrictive_flag": "1", "account_type": "Poupança"},
     "Cinza", ["B1", "B2", "B3"], 2.25),
    ({"birth_date": days(27393)}, "Verde", [], 95),
    ({"birth_date": days(27394)}, "Cinza", ["B4"], 95),
    ({"birth_date": days(27394), "avg_balance": "NULL"}, "Verde", [], 95),
    ({"birth_date": days(27394), "avg_balance": "50000"}, "Verde", [], 95),
    ({"birth_date": days(27394), "income_value": "10000"}, "Verde", [], 99.1643),
    ({"account_type": "Poupança"}, "Vermelho", ["V2"], 95),
    ({"account_type": "Corrente + Poupança"}, "Verde", [], 95),
    ({"income_date": days(1461)}, "Verde", [], 95),
    ({"income_date": days(1462)}, "Vermelho", ["V3"], 95),
    ({"income_value": "1412"}, "Vermelho", ["V4"], 87),
    ({"score_band": "N05"}, "Vermelho", ["V5"], 85),
    ({"score_band": "N09"}, "Vermelho", ["V5"], 78),
    ({"score_band": "3"}, "Vermelho", ["V5"], 95),
    ({"score_band": "n1"}, "Verde", [], 100),
    ({"final_stage": "03"}, "Vermelho", ["V6"], 88),
    ({"max_delay_days": "15"}, "Verde", [], 90),
    ({"max_delay_days": "30"}, "Verde", [], 86),
    ({"max_delay_days": "59.5"}, "Verde", [], 82),
    ({"max_delay_days": "60"}, "Vermelho", ["V7"], 80),
    ({"max_delay_days": "-1"}, "Verde", [], 80),
    ({"has_valid_contact": "0", "agency_is_main": "0"}, "Vermelho", ["V8", "V9"], 95),
    ({"employment_link": "Inativo"}, "Verde", [], 99),
    ({"score_band": "N01", "final_stage": "1", "income_value": "20000", "employment_link": "CLT",
      "potential_pct": "150", "has_restrictive_flag": "1"}, "Cinza", ["B3"], 38.1),
    ({"account_type": "NULL", "income_date": "NULL", "income_value": "NULL", "score_band": "NULL",
      "final_stage": "NULL", "potential_pct": "NULL"}, "Vermelho", ["V2", "V3", "V4", "V5", "V6"], 59),
]


def lines_frame(spark, lines):
    schema = "extract_id bigint, line_no bigint, branch_code string, ref_date date, " + ", ".join(
        f"{f} string" for f in LINE_FIELDS)
    rows = [(1, ln, "0001", dt.date(2024, 6, 30), *[line.get(f) for f in LINE_FIELDS]) for ln, line in lines]
    return spark.createDataFrame(rows, schema)


def enriched(spark, lines):
    typed = type_lines(lines_frame(spark, lines))
    clients = client_rollup(derive_recency(derive_age(typed, AS_OF), AS_OF))
    return enrich(clients, 1412.0)


@pytest.fixture(scope="module")
def case_rows(spark):
    lines = [(1, {**BASE, **changes, "client_id": str(i + 1)}) for i, (changes, *_rest) in enumerate(CASES)]
    return {r["client_id"]: r for r in enriched(spark, lines).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_boundary_case(case_rows, i):
    changes, farol, reasons, score = CASES[i]
    row = case_rows[str(i + 1)]
    assert row["farol"] == farol
    expected = [REASONS[r] for r in reasons] if reasons else [K.GREEN_REASON]
    assert row["farol_motivos"] == expected
    assert row["credit_priority_score"] == pytest.approx(score, abs=5e-5)
    assert row["credit_eligible"] == (farol == "Verde")
    assert row["is_encarteiravel"] == (farol == "Verde")
    assert row["is_impedido"] == (farol == "Cinza")


def test_rollup_first_row_first_value_extremes(spark):
    lines = [
        (1, {**BASE, "client_id": "9", "employment_link": "NULL", "income_value": "NULL", "income_date": "01/01/2019",
             "last_movement_date": "01/03/2024", "is_in_loss_flag": "0", "max_delay_days": "NULL", "product_name": "Seguro"}),
        (2, {**BASE, "client_id": "9", "employment_link": "CLT", "income_value": "3000", "income_date": "01/01/2024",
             "last_movement_date": "01/06/2024", "is_in_loss_flag": "1", "max_delay_days": "20", "product_name": "NULL"}),
        (3, {**BASE, "client_id": "9", "employment_link": "CLT", "income_value": "9000", "income_date": "NULL",
             "last_movement_date": "NULL", "is_in_loss_flag": "NULL", "max_delay_days": "5", "product_name": "Cartão"}),
    ]
    for order in (lines, lines[::-1]):
        typed = type_lines(lines_frame(spark, order).repartition(3))
        row = client_rollup(derive_recency(derive_age(typed, AS_OF), AS_OF)).collect()[0]
        assert row["employment_link"] is None
        assert row["income_value"] == 3000.0
        assert row["income_date"] == dt.datetime(2019, 1, 1)
        assert row["months_since_income_update"] == pytest.approx(182 / 30.4375)
        assert row["last_movement_date"] == dt.datetime(2024, 6, 1)
        assert row["is_in_loss"] is True
        assert row["max_delay_days"] == 20.0
        assert row["products_list"] == ["Cartão", "Seguro"]
        assert row["products_count"] == 3


def test_ids_keep_leading_zeros_and_null_ids_group(spark):
    lines = [(1, {**BASE, "client_id": "007"}), (2, {**BASE, "client_id": "7"}),
             (3, {**BASE, "client_id": "NULL"}), (4, {**BASE, "client_id": "nan"})]
    rows = enriched(spark, lines).collect()
    assert sorted(r["client_id"] or "" for r in rows) == ["", "007", "7"]


SOUND = dict(farol=K.GREEN, has_restrictive=False, is_in_loss=False, max_delay_days=59.0, months_since_income_update=48.0, months_since_movement=6.0,
             has_valid_contact=True)


@pytest.mark.parametrize("change, eligible", [
    ({}, True), ({"farol": K.RED}, False), ({"farol": K.GREY}, False), ({"farol": None}, False),
    ({"has_restrictive": True}, False), ({"has_restrictive": None}, True), ({"is_in_loss": True}, False), ({"is_in_loss": None}, True),
    ({"max_delay_days": 60.0}, False), ({"max_delay_days": None}, True),
    ({"months_since_income_update": 48.1}, False), ({"months_since_income_update": None}, False),
    ({"months_since_movement": 6.1}, False), ({"months_since_movement": None}, False),
    ({"has_valid_contact": False}, False), ({"has_valid_contact": None}, False),
])
def test_each_term_of_eligibility_counts(spark, change, eligible):
    """The class is given here, since the rules make no client green who fails another term."""
    assert told(credit_eligibility(client_rows(spark, {**SOUND, **change})), "credit_eligible") == [(eligible,)]
