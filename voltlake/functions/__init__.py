"""Column-expression building blocks shared by all operators."""

from voltlake.functions.numeric import (
    as_exact,
    bounded,
    exact_sum,
    mean_half_up,
    ratio_half_up,
    round_half_up,
    to_double,
)
from voltlake.functions.timeparse import date_prefix, hour_text_to_ts, parse_instant
from voltlake.functions.loose import loose_count
from voltlake.functions.draws import draw_bool, draw_choice, draw_int, draw_uniform, draw_unit

__all__ = [
    "as_exact",
    "bounded",
    "exact_sum",
    "mean_half_up",
    "ratio_half_up",
    "round_half_up",
    "to_double",
    "date_prefix",
    "hour_text_to_ts",
    "parse_instant",
    "loose_count",
    "draw_choice",
    "draw_int",
    "draw_unit",
    "draw_bool",
    "draw_uniform",
]
