"""Column functions for numeric parsing, rounding and monetary calculations."""

import math
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from tillroll.functions.columns import ColumnOrName, apply_rule, as_column
from tillroll.functions.text import trim

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinity with null, since Spark would otherwise sort them above every number."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def parse_id(text: ColumnOrName) -> Column:
    """Parse optionally signed digits as a ``bigint``. Return null for anything else, such as ``8.00E+09``."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal with an optional exponent. Return null for anything else, such as ``10%`` or ``2d``."""
    return apply_rule(_cast_if_matches(text, _DECIMAL_PATTERN, "double"), finite)


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return apply_rule(
        trim(text), lambda value: when(value.rlike(pattern), value.try_cast(data_type))
    )


def exact(amount: ColumnOrName, places: int = 2) -> Column:
    """Convert an amount to a decimal of scale ``places``, or null if summing a trillion such amounts would overflow."""
    amount = as_column(amount)
    # Spark casts a double to a decimal via a string. Converting via a scaled integer is several times faster.
    fast_decimal = rint(amount * 10**places).try_cast("bigint") * Decimal(10) ** -places
    return coalesce(
        fast_decimal,
        when(_fits_decimal(amount, places), amount.cast(f"decimal(38, {places})")),
    )


def excess(amount: ColumnOrName, places: int = 2) -> Column:
    """Return the amount if it is too large for `exact`, otherwise null."""
    return when(~_fits_decimal(amount, places), as_column(amount))


def combine_sums(exact_sum: ColumnOrName, excess_sum: ColumnOrName) -> Column:
    """Add the separate sums of `exact` and `excess` as a double, treating nulls as 0."""
    return coalesce(as_column(exact_sum).cast("double"), lit(0.0)) + coalesce(
        excess_sum, lit(0.0)
    )


def exact_total(
    amount: ColumnOrName, places: int = 2, over: WindowSpec | None = None
) -> Column:
    """Sum monetary amounts independently of partitioning, without overflowing on extreme values."""
    sums = F.sum(exact(amount, places)), F.sum(excess(amount, places))
    return combine_sums(
        *(sum_expr if over is None else sum_expr.over(over) for sum_expr in sums)
    )


def _fits_decimal(amount: ColumnOrName, places: int) -> Column:
    return F.abs(amount) < 10.0 ** (26 - places)


def total(number: ColumnOrName) -> Column:
    """Aggregate with ``sum``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(number), lit(0))


def round_half_even(number: ColumnOrName, places: int | None = 2) -> Column:
    """Round half to even by scaling up, rounding to an integer and scaling down, all in double precision.

    This matches NumPy and pandas. Spark's ``round`` and ``bround`` use the decimal representation instead
    and differ by a cent on about 1% of sales. With ``places=None`` no rounding is applied.
    """
    number = as_column(number).cast("double")
    return number if places is None else rint(number * 10**places) / 10**places


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int | None = None
) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return round_half_even(
        try_divide(
            as_column(numerator).cast("double"), as_column(denominator).cast("double")
        ),
        places,
    )


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int | None = None
) -> Column:
    """Return ``numerator / denominator * 100`` as a double, or null if the denominator is 0."""
    return round_half_even(ratio(numerator, denominator) * 100, places)


def line_revenue(
    price: ColumnOrName = "price",
    quantity: ColumnOrName = "quantity",
    discount: ColumnOrName = "discount",
) -> Column:
    """Compute line item revenue after discount, rounded to the cent. Return null if the price is null."""
    return round_half_even(
        as_column(price) * as_column(quantity) * (1 - as_column(discount))
    )
