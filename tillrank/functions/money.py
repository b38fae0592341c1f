"""Arithmetic and aggregations for monetary amounts.

A line item's *gross* is quantity times price as a double, and its *amount* is the gross rounded to
cents. Amounts are summed exactly because floating-point sums depend on row order and would give
customers with the same spend different scores.

No decimal type covers the full double range, so :data:`tillrank.schemas.MONEY_TYPE` has two fields.
``exact`` sums amounts below 10^26, with headroom for ten billion maximum-size amounts. ``excess``
sums larger amounts as doubles. The struct is null if there is no amount.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillrank.functions.ranks import integer_divide
from tillrank.schemas import AMOUNT_TYPE, MONEY_TYPE, SPEND_TYPE

# Below this limit, half-cent values have at most 15 digits and always map to distinct doubles.
_HALF_CENTS_EXACT_BELOW = 1e12
_UNROUNDED_EXACT_BELOW = 1e22

# Cents are summed in four groups of seven digits. Typical amounts only use the lower two groups.
_DIGIT_GROUP_BASE = 10**7


def to_cents(gross: Column) -> Column:
    """Round a double's string representation to a two-place decimal, e.g. 1.005 becomes 1.01.

    Ties round away from zero. The result is the ``exact`` field of :func:`gross_to_money`, and is
    null for magnitudes of 10^26 or more.
    """
    return gross.try_cast(AMOUNT_TYPE)


def make_money(exact: Column, excess: Column) -> Column:
    """Build a money struct, or return null if both fields are null."""
    money_struct = F.struct(exact.alias("exact"), excess.alias("excess"))
    return F.when(exact.isNotNull() | excess.isNotNull(), money_struct)


def gross_to_money(gross: Column) -> Column:
    """Convert a line item's gross to a money struct, or null if the gross is not finite."""
    money_struct = F.struct(
        to_cents(gross).cast(SPEND_TYPE).alias("exact"),
        _overflow_amount(gross).alias("excess"),
    )
    return F.when(F.abs(gross) < math.inf, money_struct)


def money_to_double(value: Column | str) -> Column:
    """Convert a money value to a double."""
    exact, excess = _split_money(value)
    return F.when(excess.isNull(), exact.cast("double")).otherwise(
        F.zeroifnull(exact) + excess
    )


def multiply_money(value: Column | str, multiplier: Column | int) -> Column:
    """Multiply a money value by an integer."""
    return make_money(*(part * multiplier for part in _split_money(value)))


def plus(one: Column | str, other: Column | str) -> Column:
    """Add two money values, ignoring nulls."""
    pairs = zip(_split_money(one), _split_money(other), strict=True)
    return make_money(*(F.coalesce(a + b, a, b) for a, b in pairs))


def sum_money(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum money values per group, or over ``window`` if one is given."""
    sums = (F.sum(part) for part in _split_money(value))
    return make_money(*(part if window is None else part.over(window) for part in sums))


def sum_gross_amounts(gross: Column) -> Column:
    """Compute ``sum_money(gross_to_money(gross))`` on primitive types, for sums over all line items.

    Formatting each double and adding decimals would cost more than reading the row. Rounding uses
    a comparison instead: a double's string representation reaches a half-cent boundary if and only
    if its value is at least the double nearest to that boundary. Each digit group is then summed
    separately as an integer.
    """
    abs_gross = F.abs(gross)
    floor_cents = F.floor(abs_gross * 100)
    rounded_cents = floor_cents + (abs_gross >= (floor_cents + 0.5) / 100).cast(
        "bigint"
    )
    bigint_cents = rounded_cents * F.signum(gross).cast("bigint")
    decimal_cents = to_cents(gross) * 100
    use_fast_path = abs_gross < _HALF_CENTS_EXACT_BELOW
    high_digits = F.when(use_fast_path, 0).otherwise(
        integer_divide(decimal_cents, _DIGIT_GROUP_BASE**2)
    )
    low_digits = F.when(use_fast_path, bigint_cents).otherwise(
        (decimal_cents % _DIGIT_GROUP_BASE**2).cast("bigint")
    )
    total_cents = F.lit(0).cast("decimal(38, 0)")
    for digits in (high_digits, low_digits):
        for digit_group in (
            integer_divide(digits, _DIGIT_GROUP_BASE),
            digits % _DIGIT_GROUP_BASE,
        ):
            total_cents = total_cents * _DIGIT_GROUP_BASE + F.sum(digit_group)
    return make_money(
        (total_cents * Decimal("0.01")).cast(SPEND_TYPE), F.sum(_overflow_amount(gross))
    )


def unrounded_sum(quantity: Column, price: Column) -> Column:
    """Sum quantity times price per group as a money value, using prices to six decimal places.

    The larger scale limits ``exact`` to products below 10^22.
    """
    gross = quantity * price
    fits_decimal = F.greatest(F.abs(gross), F.abs(price)) < _UNROUNDED_EXACT_BELOW
    return make_money(
        F.sum(F.when(fits_decimal, quantity * price.try_cast("decimal(28, 6)"))),
        F.sum(F.when(~fits_decimal & (F.abs(gross) < math.inf), gross)),
    )


def item_amounts(basket: Column) -> Column:
    """Return the amount of each basket item without reading the item names."""
    return F.zip_with(
        basket["quantity"],
        basket["price"],
        lambda quantity, price: gross_to_money(quantity * price),
    )


def basket_total(basket: Column) -> Column:
    """Sum a basket's item amounts into a money value."""
    return F.aggregate(item_amounts(basket), F.lit(None).cast(MONEY_TYPE), plus)


def total(value: Column | str) -> Column:
    """Sum money values per group and return a double, or null if there are no amounts."""
    return money_to_double(sum_money(value))


def total_or_zero(value: Column | str) -> Column:
    """Aggregate like :func:`total`, but return 0 if there are no amounts."""
    return F.coalesce(total(value), F.lit(0.0))


def _overflow_amount(gross: Column) -> Column:
    """Return the gross if it is finite and overflows :func:`to_cents`. It needs no rounding."""
    return F.when((F.abs(gross) >= 1e26) & (F.abs(gross) < math.inf), gross)


def _split_money(value: Column | str) -> tuple[Column, Column]:
    value = F.col(value) if isinstance(value, str) else value
    return value["exact"], value["excess"]
