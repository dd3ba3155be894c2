"""Text helpers: Unicode-aware trimming, missing-value tokens, masking and folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..constants import NA_TOKENS

# Unicode white space (White_Space property, no-break space included).
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def ustrip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; Spark's `trim` alone removes spaces only."""
    return F.trim(c, F.lit(SPACES))


def is_na(c: Column) -> Column:
    """True when the value is null or a whole missing-value token (case-sensitive)."""
    return c.isNull() | c.isin(*NA_TOKENS)


def na_to_null(c: Column) -> Column:
    """The text as written, or null when it is null or a missing-value token."""
    return F.when(~c.isin(*NA_TOKENS), c)


def mask_name(c: Column) -> Column:
    """First word, a space, the last word's first character and a dot.

    Words are runs of non-white-space characters.  One word gives 'Ana .'; a null or
    blank name gives the empty string.
    """
    words = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"(?U)(\S+)"), 1)
    n = F.size(words)
    initial = F.when(n >= 2, F.substring(F.element_at(words, -1), 1, 1)).otherwise(F.lit(""))
    return F.when(n >= 1, F.concat(F.element_at(words, 1), F.lit(" "), initial, F.lit("."))).otherwise(F.lit(""))


def canonical_client_id(c: Column) -> Column:
    """Client id with surrounding white space and leading zeros removed; all zeros give '0'."""
    stripped = F.regexp_replace(ustrip(c), r"^0+", "")
    return F.when(c.isNull(), None).when((stripped == "") & (ustrip(c) != ""), F.lit("0")).otherwise(stripped)


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(bare.lower().split())


@F.pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold)


def fold_text(c: Column) -> Column:
    """Canonical decomposition, combining marks removed, lower-cased, white space runs
    collapsed to one space and trimmed.  Spark has no Unicode normalization built-in, so
    this one step runs as an Arrow-batched pandas UDF; callers apply it to distinct
    values only."""
    return _fold_udf(c)
