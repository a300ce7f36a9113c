"""Exact money arithmetic.

Money is a decimal with two places; sums widen the type, so every amount
that leaves an operator is cast back to ``decimal(18,2)``. Splits are done in
integer cents so that shares always add up to the amount split.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.schemas import MONEY


def money(col: Column | str) -> Column:
    """Cast to the ledger money type, decimal(18,2)."""
    return _col(col).cast(MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of amounts as money; an empty sum is null (callers coalesce where 0 is meant)."""
    return F.sum(_col(col)).cast(MONEY)


def to_cents(col: Column | str) -> Column:
    """A two-place decimal as a whole number of cents."""
    return (_col(col) * 100).cast("bigint")


def from_cents(col: Column | str) -> Column:
    """Whole cents back to decimal(18,2), exactly."""
    return (_col(col).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def share_of(amount: Column | str, share: float | str | Decimal) -> Column:
    """``share`` of an amount, rounded half up to cents, in cents."""
    factor = Decimal(str(share))
    return to_cents(F.round(_col(amount) * F.lit(factor), 2))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
