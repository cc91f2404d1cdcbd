"""Column expressions shared by the operators (all built-in, JVM-side)."""

from tillroll.functions.calendar import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    list_position,
    month_name,
    weekday_name,
)
from tillroll.functions.ids import numeric_prefix, reads_as_zero
from tillroll.functions.money import line_revenue, round_half_up, round_money
from tillroll.functions.numbers import nan_to_null, significant_label

__all__ = [
    "MONTH_NAMES",
    "WEEKDAY_NAMES",
    "line_revenue",
    "list_position",
    "month_name",
    "nan_to_null",
    "numeric_prefix",
    "reads_as_zero",
    "round_half_up",
    "round_money",
    "significant_label",
    "weekday_name",
]
