"""Reading ISO-8601 text.

Dates are the first ten characters of the text, with no zone conversion.
Instants are parsed only when the text has a full date and clock, so a bare
year or junk gives null instead of a guessed instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
_HOUR_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c) -> Column:
    """Date of the first ten characters; null when they are not a date."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DATE_RE), F.try_to_date(head, "yyyy-MM-dd"))


def parse_instant(c) -> Column:
    """Instant of ISO text; '+00:00' and 'Z' are UTC, bad text gives null."""
    t = _col(c)
    return F.when(t.rlike(_INSTANT_RE), t.try_cast("timestamp"))


def hour_text_to_ts(c) -> Column:
    """Start of the hour named by 'YYYY-MM-DDTHH' text, in UTC."""
    t = _col(c)
    return F.when(t.rlike(_HOUR_RE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH")))
