"""Sums of doubles that do not depend on the order of addition.

Adding doubles rounds at every step, so the same amounts in another order, or
on another number of partitions, may give another last digit. Here every amount
is cut into four whole numbers of 24 bits, which add up exactly in any order;
the sums are put together once, at the end. They can also be stored and added up
again later without loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Places of the whole numbers, as powers of two, and where amounts are too large for them.
PLACES = {"high": 24, "units": 0, "parts": -24, "rest": -48}
TOO_LARGE = 2.0**48
MASK = (1 << 24) - 1
SUMS = "struct<high:bigint,units:bigint,parts:bigint,rest:bigint,large:double>"


def digits(amount: Column) -> Column:
    """An amount as whole numbers, all NULL if it is NULL.

    Exact for amounts with at most 48 binary places, which is all from 32 on;
    what is smaller is cut there. Amounts of 2**48 or more, infinite ones and NaN
    stay as they are in ``large``, whose sum alone may depend on the order.
    """
    small = F.abs(amount) < TOO_LARGE
    whole = F.when(small, F.floor(amount)).when(amount.isNotNull(), F.lit(0))
    fraction = F.when(small, F.floor((amount - F.floor(amount)) * 2.0**48)).when(amount.isNotNull(), F.lit(0))
    part = lambda value, name: value.cast("bigint").alias(name)
    return F.struct(
        part(F.shiftright(whole, 24), "high"), part(whole.bitwiseAND(MASK), "units"), part(F.shiftright(fraction, 24), "parts"), part(fraction.bitwiseAND(MASK), "rest"),
        F.when(small, 0.0).otherwise(amount).alias("large"),
    )


def sum_digits(numbers: Column) -> Column:
    """Aggregate: the sums of :func:`digits`, or of such sums."""
    return F.struct(*(F.sum(numbers[name]).alias(name) for name in (*PLACES, "large")))


def total(sums: Column) -> Column:
    """The number that summed digits stand for; NULL if there was no amount."""
    return sum((sums[name] * 2.0**place for name, place in reversed(PLACES.items())), F.lit(0.0)) + sums["large"]


def exact_sum(amount: Column | str) -> Column:
    """Aggregate: the sum of the non-NULL amounts, the same in any order."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return total(sum_digits(digits(amount)))


def exact_mean(amount: Column | str) -> Column:
    """Aggregate: the mean of the non-NULL amounts, the same in any order."""
    return F.try_divide(exact_sum(amount), F.count(amount))
