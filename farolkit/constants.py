"""Fixed vocabularies of the portfolio rules: field names, missing-value tokens and the
class and reason texts, which are output data and must stay byte for byte as written."""

# Missing-value tokens: a whole text value equal to one of these (case-sensitive) is missing.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Flag spellings read as false (compared lower-cased, after trimming), besides zero and missing.
FALSE_WORDS = ("false", "f", "n", "no", "nao", "não")

# Logical fields of an extract line, in output order.
TEXT_FIELDS = (
    "client_id", "client_name", "employment_link", "account_type", "score_band",
    "final_stage", "portfolio", "product_name",
)
DATE_FIELDS = ("birth_date", "income_date", "last_movement_date", "contract_start_date")
NUMBER_FIELDS = ("income_value", "max_delay_days", "potential_pct", "avg_balance")
FLAG_FIELDS = ("has_restrictive_flag", "is_in_loss_flag", "has_valid_contact", "agency_is_main")

# The 19 logical fields an extract line carries into the client table, in line order.
LINE_FIELDS = (
    "client_id", "client_name", "birth_date", "income_value", "income_date",
    "employment_link", "last_movement_date", "account_type", "has_restrictive_flag",
    "is_in_loss_flag", "score_band", "final_stage", "max_delay_days", "has_valid_contact",
    "agency_is_main", "portfolio", "potential_pct", "avg_balance", "product_name",
)

# Fields every layout must map before a file can be processed.
ENFORCED_FIELDS = (
    "client_id", "client_name", "last_movement_date", "account_type", "income_value",
    "income_date", "score_band", "final_stage", "max_delay_days", "has_valid_contact",
    "agency_is_main",
)

# Traffic-light classes, in display order.
GREEN, RED, GREY = "Verde", "Vermelho", "Cinza"
CLASSES = (GREEN, RED, GREY)

# Blocking reasons (grey), in rule order.
BLOCK_LOST = "Movimentação > 18m (Perdido)"
BLOCK_LOSS = "Em prejuízo"
BLOCK_RESTRICTION = "Restrição impeditiva"
BLOCK_ELDERLY = "PF > 75a com renda < 10k e aplicações < 50k"

# Qualification failures (red), in rule order.
FAIL_INACTIVE = "Movimentação 6-18m (Inativo)"
FAIL_NO_MOVEMENT = "Sem movimento recente (não ativo)"
FAIL_NOT_CURRENT_ACCOUNT = "Não correntista (ex: poupança)"
FAIL_STALE_INCOME = "Renda desatualizada (> 4 anos)"
FAIL_LOW_INCOME = "Renda <= 1 salário mínimo"
FAIL_SCORE_BAND = "Escore fora de N01-N04"
FAIL_STAGE = "Estágio final fora 01-02"
FAIL_DELAY = "Atraso >= 60 dias"
FAIL_CONTACT = "Sem contato válido"
FAIL_MAIN_BRANCH = "Conta principal fora da agência"

# The single reason of a green client.
GREEN_REASON = "Encarteirável (cumpre premissas)"

# Report labels.
NOT_INFORMED = "Não informado"
NO_REASON = "Sem motivo"

# Delay buckets (left-open, right-closed): label, lower bound, upper bound.
DELAY_BUCKETS = (
    ("0", -1.0, 0.0),
    ("1-15", 0.0, 15.0),
    ("16-30", 15.0, 30.0),
    ("31-59", 30.0, 59.0),
    ("60+", 59.0, 9999.0),
)

DEFAULT_MIN_WAGE = 1412.0
DAYS_PER_MONTH = 30.4375
DAYS_PER_YEAR = 365.25
