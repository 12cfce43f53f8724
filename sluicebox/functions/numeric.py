"""Numeric helpers that implement the library's conventions for ties, division by zero and fractions."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.naming import quoted

# Rank scores at this precision so that floating-point summation order cannot affect tie-breaking.
RANKING_DECIMALS = 9


def is_finite(name: str) -> Column:
    """Return false for NaN and both infinities. Written as a range check to allow Parquet predicate pushdown."""
    return F.expr(f"{quoted(name)} > double('-inf') AND {quoted(name)} < double('inf')")


def ranking_key(name: str, decimals: int = RANKING_DECIMALS) -> Column:
    """Return a sort key equivalent to rounding the column to `decimals` places."""
    return F.expr(f"rint({quoted(name)} * 1e{decimals:d}) + 0D")


def zero_if_tiny(value: Column) -> Column:
    """Replace near-zero values with 0 to remove floating-point error from sums that should cancel out."""
    return F.when(F.abs(value) <= 10.0**-RANKING_DECIMALS, 0.0).otherwise(value)


def clip(value: Column, bounds: tuple[float, float]) -> Column:
    """Clamp `value` to `bounds`, preserving nulls."""
    low, high = map(float, bounds)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is 0 or either operand is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def to_exact_fraction(value: float | Fraction) -> Fraction:
    """Convert a value in [0, 1] to a fraction using its decimal representation, so 0.03 is exactly 3/100."""
    fraction = value if isinstance(value, Fraction) else Fraction(str(value))
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies from 0 to 1, not at {value}")
    return fraction


def sql_double(value: float | None) -> str:
    """Format `value` as a SQL double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_sum(terms: Sequence[str]) -> str:
    """Sum SQL expressions as a balanced tree, which stays shallow even with thousands of terms."""
    if len(terms) < 2:
        return terms[0] if terms else "0"
    return (
        f"({sql_sum(terms[: len(terms) // 2])} + {sql_sum(terms[len(terms) // 2 :])})"
    )
