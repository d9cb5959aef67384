"""Column expressions shared by the operators."""

from wardwatch.functions.expressions import (
    age_band,
    days_between,
    hours_between,
    join_left,
    named,
    rnd,
    strict_sum_if,
)

__all__ = ["age_band", "days_between", "hours_between", "join_left", "named", "rnd", "strict_sum_if"]
