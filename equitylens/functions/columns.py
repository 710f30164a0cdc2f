"""Column expressions shared by the operators.

Everything here builds plain ``pyspark.sql.Column`` expressions, so the
operators that use them stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 5% critical value of the standard normal distribution.
NORMAL_95_TWO_SIDED = 1.959963984540054

# Coefficients of the polynomial in ``two_sided_normal_p``, from the constant up: a Chebyshev fit to
# log(erfc(x) * exp(x * x) / t) over all x >= 0, with t = 2 / (2 + x), as powers of 2 * t - 1.
_TAIL = (
    -0.6717940840566908, 0.6726432239778205, 0.04734330684146408, -0.04689561024559778, -0.009872689345622363,
    0.008824938932806238, 0.0017589331617419025, -0.0023458170199482263, -0.00014624290575506124,
    0.000673708970519951, -9.375853425383435e-05, -0.0001744258230664335, 7.14900140459435e-05,
    3.206555025103898e-05, -3.0411370045109142e-05, -4.066566797490134e-07, 8.94132727852391e-06,
    -2.3524664102309887e-06, -1.7046857542868377e-06, 8.546256581399615e-07, 1.5643124236717474e-07,
    -1.1810303803907163e-07, 1.3800271262609253e-09)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; Spark would otherwise order NaN above every number."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def positive_or_null(c: str | Column) -> Column:
    """Keep strictly positive, non-NaN values; everything else is missing."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (c > 0), c)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null instead of raising on a zero divisor."""
    return F.try_divide(num, den)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(col_of(c), digits)


def guarded_corr(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null when fewer than two pairs exist or either side has zero variance,
    instead of the divide-by-zero error of ``corr`` under ANSI mode.  The
    centred sums come from Spark's numerically stable moment aggregates.
    """
    y, x = col_of(y), col_of(x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    ok = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, clamp_unit(sxy / F.sqrt(sxx * syy)))


def clamp_unit(r: Column) -> Column:
    """Clamp the rounding overshoot of a correlation just outside [-1, 1]."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def two_sided_normal_p(z: str | Column) -> Column:
    """``2 * (1 - Phi(|z|))`` in double precision, far into the tail."""
    a = F.abs(col_of(z))
    t = 2.0 / (2.0 + a / math.sqrt(2.0))
    # Folding over an array keeps the polynomial a short expression, evaluated once for each row.
    power = F.aggregate(F.array(*map(F.lit, reversed(_TAIL))), F.lit(0.0), lambda sum_, c: sum_ * (2.0 * t - 1.0) + c)
    return t * F.exp(power - a * a / 2.0)
