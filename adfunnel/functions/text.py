"""Locale-independent string formatting for numbers and rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    replace,
    struct,
    to_json,
    when,
)


def format_thousands(count: Column | str) -> Column:
    return format_number(count, 0)


def format_fixed(value: Column, decimals: int) -> Column:
    """Format a double's exact value to ``decimals`` places, rounding half to even, without thousands separators.

    ``format_number`` handles every value except half a unit in the last decimal place, which it can treat as a tie
    even though no double represents that value exactly.
    """
    half_unit = float(f"5e-{decimals + 1}")
    formatted = replace(format_number(value, decimals), lit(","))
    return when(value == half_unit, f"{half_unit:.{decimals}f}").otherwise(formatted)


def format_percent(fraction: Column) -> Column:
    return concat(format_fixed(fraction * 100, 2), lit("%"))


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, keeping null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
