"""Day-first dates in the shapes branch files use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from .text import ustrip

# d/M/yyyy, d-M-yyyy or d.M.yyyy (one separator throughout), a time possibly following.
_DAY_FIRST = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4})(?= |$)"
# dd/MM/yyyy, the usual shape.
_USUAL = r"^[0-9]{2}/[0-9]{2}/(?:1[7-9]|2[01])[0-9]{2}\z"
# yyyy-M-d, optionally followed by one space and H:mm or H:mm:ss.  Years lie in the range of
# nanosecond timestamps, 1677..2262.
DATE_PATTERN = (r"^(?:167[7-9]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[0-2])"
                r"-[0-9]{1,2}-[0-9]{1,2}(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?$")


def parse_day_first(c: Column, data_type=None) -> Column:
    """Local date-time (timestamp_ntz) of a day-first text, or null.

    Invalid calendar dates and times, years outside 1677..2262 and other shapes give null.
    Typed date or timestamp input is only cast.
    """
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return c.cast("timestamp_ntz")
    text = c.cast("string")
    turned = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    year_first = F.regexp_replace(ustrip(text), _DAY_FIRST, "$4-$3-$1")
    # The cast alone would accept other shapes too, such as a year or a time zone.
    accepted = F.regexp_extract(year_first, DATE_PATTERN, 0)
    return F.when(text.rlike(_USUAL), turned).otherwise(accepted).try_cast("timestamp_ntz")
