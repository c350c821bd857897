"""Exact decimal arithmetic for ratios, means and percentages.

Doubles misround at two places (23/160*100 is 14.375 exactly, but 14.37 as a
double), and Spark's decimal division keeps only six fraction digits, which
can round a value twice. Ratios here are computed on integers instead:
``round_half_away(a / b, p) = sign(a) * floor((2*|a|*10^p + b) / (2*b)) / 10^p``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loss amounts carry four decimal places.
LOSS_SCALE = 4


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, places: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, with no
    intermediate rounding.

    ``num`` is an integer, or a decimal with at most ``num_scale`` fraction
    digits; ``den`` is an integer. NULL when either is NULL or ``den`` is 0.
    The result is ``decimal(38, places)``.
    """
    num, den = _as_col(num), _as_col(den)
    unit = 10**num_scale
    a = (num * F.lit(unit)).cast("decimal(38,0)") * F.lit(10**places).cast("decimal(38,0)")
    b = den.cast("decimal(38,0)") * F.lit(unit).cast("decimal(38,0)")
    q = _integral_div((F.abs(a) * 2 + b).cast("decimal(38,0)"), (b * 2).cast("decimal(38,0)"))
    signed = F.when(a < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when((b != 0) & a.isNotNull(), value)


def _integral_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative whole decimals, exactly: the remainder
    is taken first so the division that follows has no fraction to round."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def mean(col: Column | str, places: int, num_scale: int = 0) -> Column:
    """Aggregate: mean of the non-NULL values, rounded exactly; NULL when none."""
    c = _as_col(col)
    return rounded_ratio(F.sum(c), F.count(c), places, num_scale)


def total_loss(prop: str = "estimated_property_loss", contents: str = "estimated_contents_loss") -> Column:
    """Per-row loss: both loss columns with a missing one counted as zero."""
    zero = F.lit(0).cast("decimal(18,4)")
    return F.coalesce(F.col(prop), zero) + F.coalesce(F.col(contents), zero)


def strict_sum(*cols: str) -> Column:
    """Per-row sum that is NULL when any operand is NULL."""
    out = F.col(cols[0])
    for c in cols[1:]:
        out = out + F.col(c)
    return out


def zero_sum(*cols: str) -> Column:
    """Per-row sum with NULL operands taken as zero."""
    out = F.coalesce(F.col(cols[0]), F.lit(0))
    for c in cols[1:]:
        out = out + F.coalesce(F.col(c), F.lit(0))
    return out


def nan_to_null(df):
    """Float NaN becomes NULL in every float or double column; other columns are unchanged."""
    return df.select(*[
        F.when(~F.isnan(F.col(name)), F.col(name)).alias(name) if dtype in ("float", "double") else F.col(name)
        for name, dtype in df.dtypes
    ])
