"""Yes/no flags in whatever spelling a file uses."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import FALSE_WORDS, NA_TOKENS
from .numbers import PLAIN_NUMBER, parse_decimal
from .text import SPACES


def _any_case(word: str) -> str:
    return "".join(f"[{ch}{ch.upper()}]" for ch in word)


# A missing-value token or a no-word in any case, white space around it allowed.
_FALSE = "^[{0}]*+(?:{1})[{0}]*+\\z".format(SPACES, "|".join([*map(re.escape, NA_TOKENS), *map(_any_case, FALSE_WORDS)]))


def parse_flag(c: Column) -> Column:
    """False for null, blank, missing tokens, numeric zero and no-words; true otherwise."""
    text = c.cast("string")
    nonzero = F.coalesce(parse_decimal(text) != 0.0, F.lit(True))
    # No word or token is a plain number, so one match settles those.
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double") != 0.0) \
        .when(text.rlike(_FALSE), F.lit(False)).when(text.rlike("[0-9]"), nonzero).otherwise(text.isNotNull())
