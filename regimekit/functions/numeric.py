"""Arithmetic rules: exact means, percentage changes, rounding and printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_sum(value: Column, decimals: int = 6) -> Column:
    """Aggregate: the sum of ``value``, independent of row order and partitioning.

    Fixed-point summation: a value written with at most ``decimals`` decimals
    is the double nearest to a whole number of units of ``10**-decimals``, and
    whole numbers add exactly and in any order as longs. So the sum of such values is the same
    on every run and every cluster layout, where a plain double sum depends on
    the order in which partial sums arrive. Values off that grid (more
    decimals, tiny values) and values too large for it are summed as doubles;
    a group whose long sum would overflow falls back to a plain double sum.
    Both sums are primitive, so the aggregate stays as cheap as ``avg``.
    NULLs are ignored; without any value the sum is 0. Sums of sums stay exact.
    """
    unit = float(10**decimals)
    scaled = value * F.lit(unit)
    whole = F.rint(scaled)
    on_grid = (whole / F.lit(unit) == value) & (F.abs(scaled) < F.lit(9e15))
    units = F.when(on_grid, whole.cast("long"))
    exact = F.try_sum(units)
    rest = F.sum(F.when(units.isNull(), value))
    overflowed = exact.isNull() & (F.count(units) > 0)
    return F.when(overflowed, F.sum(value)).otherwise(
        F.coalesce(exact.cast("double") / F.lit(unit), F.lit(0.0))
        + F.coalesce(rest, F.lit(0.0))
    )


def exact_mean(value: Column, decimals: int = 6) -> Column:
    """Aggregate: the mean of ``value`` by ``exact_sum``; NULLs are ignored."""
    return exact_sum(value, decimals) / F.count(value)


def decimal_mean(value: Column, scale: int = 15) -> Column:
    """Aggregate: the mean with every value summed as ``decimal(38, scale)``.

    Exact for values with up to ``scale`` decimals, but each update of a
    38-digit decimal buffer allocates, so it costs about twice ``avg``.
    It serves as the cross-check of ``exact_mean``, which gives the same
    result for values on its grid at close to the cost of ``avg``.
    """
    return F.sum(value.cast(DecimalType(38, scale))).cast("double") / F.count(value)


def percent_change(current: Column, previous: Column, zero_base: str = "error") -> Column:
    """``((current - previous) / previous) * 100``; NULL when there is no base.

    The divisor keeps its sign. A zero base fails the job with
    ``zero_base="error"`` (the default) and yields NULL with ``"null"``.
    """
    if zero_base == "error":
        divisor = F.when(
            previous == 0,
            F.raise_error(F.lit("percent change against a zero base")),
        ).otherwise(previous)
    elif zero_base == "null":
        divisor = F.when(previous != 0, previous)
    else:
        raise ValueError(f"zero_base must be 'error' or 'null', not {zero_base!r}")
    return ((current - previous) / divisor) * F.lit(100)


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round halves away from zero on the shortest decimal form of the double.

    So 1.005 becomes 1.01 and 0.495 becomes 0.5; NULL stays NULL.
    """
    return F.round(col, scale)


def plain_decimal_text(col: Column, scale: int = 2) -> Column:
    """Print a number in plain notation with exactly ``scale`` decimals.

    No grouping separators and no exponent; negative zero prints as zero.
    NULL gives NULL. The input should already be rounded to ``scale``.
    """
    return F.when(
        col.isNotNull(),
        F.format_string(f"%.{scale}f", col + F.lit(0.0)),
    )
