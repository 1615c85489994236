"""Lenient reading of counts that arrive as loose JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_count(c) -> Column:
    """A count from JSON text: number -> integer part, '"4"' -> 4, list -> its length.

    JSON null, booleans, empty text, other strings, objects, junk and numbers
    beyond the range of a long give 0.
    """
    text = F.col(c) if isinstance(c, str) else c
    v = F.try_parse_json(text)
    as_array = F.try_variant_get(v, "$", "array<variant>")
    as_long = F.try_variant_get(v, "$", "bigint")
    is_bool = F.trim(text).isin("true", "false")
    return F.when(is_bool, F.lit(0).cast("long")).otherwise(
        F.coalesce(F.size(as_array).cast("long"), as_long, F.lit(0).cast("long"))
    )
