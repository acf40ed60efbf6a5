"""Exact decimal money expressions.

Amounts are ``decimal(18,2)`` and sums ``decimal(28,2)``; nothing passes through
floating point, so results do not depend on partitioning or summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.schemas import MONEY, TOTAL

DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"
LEDGER_TYPES = (DEPOSIT, WITHDRAWAL)

# A decimal number as typed by a person: optional sign, digits with at most one
# point ("7." and ".5" pass) and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def money(c) -> Column:
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def total(c) -> Column:
    return F.col(c).cast(TOTAL) if isinstance(c, str) else c.cast(TOTAL)


def zero() -> Column:
    return F.lit(0).cast(TOTAL)


def signed_amount(type_col: str = "type", amount_col: str = "amount") -> Column:
    """+amount for a deposit, -amount for anything else (only ledger types reach it)."""
    return F.when(F.col(type_col) == DEPOSIT, F.col(amount_col)).otherwise(-F.col(amount_col))


def parse_amount_text(text: Column) -> Column:
    """Strictly read trimmed text as euros, half-up to cents; null when unreadable or out of range.

    ``1e3`` is 1000.00, ``.5`` is 0.50 and ``0.005`` is 0.01; ``1,50``, ``NaN``,
    ``Infinity``, ``12abc`` and ``€20`` are null.
    """
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(MONEY))


def cents_text(c: Column) -> Column:
    """Two-decimal text with no thousands separator."""
    return c.cast(TOTAL).cast("string")
