"""Column expressions shared by the operators: text cleaning, parsing of dates, numbers and
flags as the branch files write them, elapsed time, and name masking.  All are Spark
built-ins except `fold_text`, a vectorized helper for Unicode decomposition."""

from .text import ustrip, is_na, na_to_null, mask_name, fold_text, canonical_client_id
from .numbers import parse_decimal, NUMBER_PATTERN
from .dates import parse_day_first, DATE_PATTERN
from .flags import parse_flag
from .elapsed import elapsed_days, months_since, age_years, default_as_of, as_of_column

__all__ = [
    "ustrip", "is_na", "na_to_null", "mask_name", "fold_text", "canonical_client_id",
    "parse_decimal", "NUMBER_PATTERN", "parse_day_first", "DATE_PATTERN", "parse_flag",
    "elapsed_days", "months_since", "age_years", "default_as_of", "as_of_column",
]
