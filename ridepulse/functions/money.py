"""Exact money arithmetic: sums in decimal, rounded half-to-even to cents."""

from pyspark.sql import Column, functions as F

# Amounts are summed as decimals wide enough for any realistic total at full precision.
MONEY_DECIMAL = "decimal(30,8)"


def exact_sum_rounded(amount: Column) -> Column:
    """Sum of amounts as an exact decimal, rounded half-to-even to 2 places, 0 when nothing; DOUBLE."""
    total = F.sum(amount.cast(MONEY_DECIMAL))
    return F.coalesce(F.bround(total, 2), F.lit(0)).cast("double")


def round_cents(amount: Column) -> Column:
    """One amount rounded half-to-even to 2 places via its decimal value; null stays null."""
    return F.bround(amount.cast(MONEY_DECIMAL), 2).cast("double")
