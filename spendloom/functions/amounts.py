"""Arithmetic on monetary amounts.

Amounts are summed as decimals, so totals are independent of partition order and reruns are deterministic.
They are cast to double only for output.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE_AMOUNT_TYPE = "decimal(28,6)"

# Doubles below the limit are summed in this type, which can add ten billion such values without overflow.
EXACT_AMOUNT, EXACT_LIMIT = "decimal(38,10)", 1e18


def parse_amount(text: Column) -> Column:
    """Parse a number with optional sign, exponent and surrounding spaces. Anything else, e.g. ``1,250.00``, is null."""
    # A bare cast would accept non-ASCII digits and ignore leading and trailing control characters.
    trimmed = F.trim(text)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii & (trimmed >= "!") & (F.substring(trimmed, -1, 1) >= "!"),
        trimmed.try_cast(INVOICE_AMOUNT_TYPE),
    )


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def finite_or_zero(name: str) -> Column:
    """Replace null, NaN and infinite values in the column with 0."""
    return F.expr(f"if(abs(`{name}`) < double('inf'), `{name}`, 0)")


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate: sum the amounts, optionally filtered by ``where``. Return 0 if there are no values to sum."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_amounts(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate: compute :func:`total` and cast it to double for output."""
    return total(amount, where).cast("double")


def sum_doubles(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate: :func:`sum_amounts` for doubles, skipping NaN. Only huge and infinite values are summed as doubles."""
    value = nan_to_null(value)
    in_range = F.abs(value) < EXACT_LIMIT
    return sum_amounts(F.when(in_range, _as_decimal(value)), where) + total(
        F.when(~in_range, value), where
    )


def _as_decimal(value: Column) -> Column:
    """Convert a double to decimal, avoiding the cast's string round trip for whole cents of up to 15 digits."""
    cents = F.rint(value * 100)
    is_whole_cents = (F.abs(cents) < 1e15) & (cents / 100 == value)
    from_cents = (cents.try_cast("bigint") * F.lit(Decimal("0.01"))).cast(EXACT_AMOUNT)
    return F.when(is_whole_cents, from_cents).otherwise(value.try_cast(EXACT_AMOUNT))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def scaled_percentage(part: Column, whole: Column, scale: int) -> Column:
    """Return ``part`` as a percentage of ``whole``, multiplied by ``10 ** scale`` and rounded half to even.

    12.5% is 125000 at scale 4 and 12 at scale 0. The result is exact: it is derived from a remainder to avoid
    double rounding, once in the division and again to ``scale``. Return null if ``whole`` is zero.
    """
    # After scaling, one output unit equals twice the denominator. Add half a unit and floor to an even number of
    # units, then round up to the next odd number only if the remainder exceeds a full unit.
    half_unit = F.abs(whole.cast("decimal(38,6)"))
    numerator = (
        part.cast("decimal(38,6)")
        * F.signum(whole).cast("int")
        * (2 * 10 ** (scale + 2))
        + half_unit
    )
    remainder = F.pmod(numerator, half_unit * 4)
    even_floor = (numerator - remainder) / (half_unit * 2)
    return F.when(
        whole != 0, even_floor + (remainder > half_unit * 2).cast("int")
    ).cast("decimal(32,0)")
