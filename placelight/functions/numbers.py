"""Column expressions for flags, clamping and parsing scraped numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores within this tolerance are treated as equal: summation order causes floating-point error.
TOLERANCE = 1e-9

_PLAIN_NUMBER = r"\A *[0-9]+(\.[0-9]+)? *\z"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def fill_null(column: Column | str, default: object) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(column, F.lit(default))


def parse_number(text: Column) -> Column:
    """Parse an unsigned decimal. Other text, e.g. ``1,204``, ``1e3`` or ``NaN``, returns null."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def scraped_number(text: Column) -> Column:
    """Parse like `parse_number`, but treat blanks and phrases such as ``No reviews`` as zero."""
    implies_zero = (F.trim(text) == "") | text.contains("No")
    return F.when(implies_zero, 0.0).otherwise(parse_number(text))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Round values within `TOLERANCE` of zero to exactly zero, so sign checks are stable."""
    return F.when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def truncate_with_tolerance(value: Column) -> Column:
    """Truncate toward zero after rounding to six decimals, so 299.9999999999 becomes 300."""
    return F.round(value, 6).try_cast("int")
