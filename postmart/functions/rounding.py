"""Rounded means as the marts and reports publish them.

Both round half away from zero to two places, and neither may round twice on the
way: the mean of integers is divided as an exact decimal, and the mean of doubles
is first cut to 15 significant digits, which is how the published numbers are made.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TYPE = "decimal(20,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_integer_mean(x) -> Column:
    """Aggregate: exact mean of an integer column, 2 places, half away from zero.

    sum / count is computed as decimal(38,19); a quotient within 1e-19 of a
    half-cent boundary would need more than 1e17 rows, so no double rounding occurs.
    """
    c = _col(x)
    n = F.count(c)
    exact = F.sum(c).cast("decimal(19,0)") / n.cast("decimal(19,0)")
    return F.when(n > 0, F.round(exact, 2)).cast(RESULT_TYPE)


def round_confidence_mean(x) -> Column:
    """Aggregate: mean of a double in [0, 1], cut to 15 significant digits, then 2 places."""
    return F.round(F.avg(_col(x)).cast("decimal(16,15)"), 2).cast(RESULT_TYPE)


def round_weighted_confidence_mean(x, weight) -> Column:
    """As :func:`round_confidence_mean`, with each value counted ``weight`` times."""
    c, w = _col(x), _col(weight)
    mean = F.sum(c * w) / F.sum(F.when(c.isNotNull(), w))
    return F.round(mean.cast("decimal(16,15)"), 2).cast(RESULT_TYPE)
