"""Column expressions used across the audit operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0

# Audit age bands: (label, inclusive lower bound); each band runs up to the next bound.
AGE_BANDS = (("Under 40", None), ("40-59", 40), ("60-79", 60), ("80 and over", 80))


def named(column: str) -> Column:
    """The column of exactly this name, whatever characters the name holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def rnd(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, exact halves to the even digit.

    Scaling first and rounding to a whole number keeps the result equal to
    ``round_even(x * 10^d, 0) / 10^d`` in other engines, which plain
    ``bround(x, d)`` does not on values such as 1.015.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = F.lit(10.0**digits)
    return F.bround(c.cast("double") * scale, 0) / scale


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact fractional hours ``later - earlier``; null when either is null."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later)).cast("double") / F.lit(MICROS_PER_HOUR)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact fractional days ``later - earlier``; null when either is null."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later)).cast("double") / F.lit(MICROS_PER_DAY)


def age_band(age: Column | str, bands=AGE_BANDS) -> Column:
    """Label an age by the band whose lower bound it reaches; null stays null."""
    a = _c(age)
    expr = None
    for i, (label, _low) in enumerate(bands):
        upper = bands[i + 1][1] if i + 1 < len(bands) else None
        cond = a < F.lit(upper) if upper is not None else a >= F.lit(bands[i][1])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def strict_sum_if(pred: Column, guard: Column) -> Column:
    """Count rows where ``pred`` is true, or null if ``guard`` is null on any row.

    Mirrors a sum without skipping missing outcomes: one unknown outcome in a
    group makes its death count unknown.
    """
    return F.when(F.count(guard) == F.count(F.lit(1)), F.count_if(pred))


def join_left(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left equi-join on ``keys``, keeping the left key columns.

    With ``null_safe`` a null key matches a null key; Spark still plans it
    as an equi-join (keys are hashed with their null marker).
    """
    if not null_safe:
        return left.join(right, list(keys), "left")
    renamed = right.select(
        *[F.col(k).alias(f"__right_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys]
    return left.join(renamed, cond, "left").drop(*[f"__right_{k}" for k in keys])


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
