"""Column expressions for rounding and ratios."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, ln, rint, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places, by scaling by ``10**digits``.

    Spark's ``round`` and ``bround`` use the decimal representation of a double, which is slower
    and rounds near-ties differently. Adding zero normalizes ``-0.0`` to ``0.0``.
    """
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale + 0.0


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient as an exact ``bigint``. Both operands may be intervals."""
    return call_function("div", as_column(dividend), lit(divisor))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole * 100``, or null where ``whole`` is zero."""
    return try_divide(part, whole) * 100


def percent_change(later: Column | str, earlier: Column | str) -> Column:
    """Return ``(later / earlier - 1) * 100``, or null where ``earlier`` is zero."""
    return (try_divide(later, earlier) - 1) * 100


def log_ratio(later: Column | str, earlier: Column | str) -> Column:
    """Return ``ln(later / earlier)`` of positive inputs, even if the ratio over- or underflows."""
    ratio = try_divide(later, earlier)
    return when(ratio.between(1e-300, 1e300), ln(ratio)).otherwise(
        ln(later) - ln(earlier)
    )
