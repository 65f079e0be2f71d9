"""Parse, aggregate and format readings as exact decimals.

Decimals make sums independent of row order and ensure that ties round away from zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    lit,
    regexp_replace,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from sanmetrics.functions.text import pad_left

READING_TYPE = DecimalType(18, 4)
ROUNDED_READING_TYPE = DecimalType(17, 2)
INTEGER_WIDTH = 10

_MANTISSA = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A\s*+{_MANTISSA}\s*+\z"
_SCIENTIFIC_PATTERN = rf"\A\s*+{_MANTISSA}[eE][+-]?[0-9]++\s*+\z"


def to_number(text: Column) -> Column:
    """Parse an ASCII number to 4 decimal places; null if invalid or of magnitude >= 10^14."""
    # Check the magnitude as a double so that extreme exponents never reach the decimal parser.
    magnitude = F.abs(text.try_cast("double"))
    exact = text.try_cast(READING_TYPE)
    scientific = when(magnitude < 1e-5, lit(0).cast(READING_TYPE)).when(
        magnitude < 1e15, exact
    )
    return when(text.rlike(_DECIMAL_PATTERN), exact).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )


def parse_reading() -> Column:
    """Parse ``value_raw`` into a decimal ``value`` column, with null for invalid input."""
    return to_number(col("value_raw")).alias("value")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count and round to 2 places; null if the count is 0."""
    return F.round(try_divide(total, count), 2).cast(ROUNDED_READING_TYPE)


def rounded_mean(value: Column | str) -> Column:
    """Aggregate to a mean rounded to 2 places. Avoids ``avg``, which rounds to 8 places first."""
    return rounded_ratio(F.sum(value), F.count(value))


def exact_mean(value: Column | str) -> Column:
    """Aggregate to an unrounded mean, as a double."""
    return try_divide(F.sum(value).cast("double"), F.count(value))


def nearest_rank_percentile(sorted_values: Column | str, percent: int) -> Column:
    """Return the given percentile of a sorted array, using the nearest-rank method."""
    rank = ceil(size(sorted_values).cast("bigint") * percent / 100)
    return element_at(sorted_values, rank.cast("int"))


def format_reading(value: Column) -> Column:
    """Format a reading without trailing zeros, such as ``250`` or ``0.5``."""
    return regexp_replace(value.cast(READING_TYPE).cast("string"), r"\.?0+$", "")


def format_integer(value: Column) -> Column:
    """Round a decimal and format it as a right-aligned integer."""
    return pad_left(F.round(value, 0).cast("string"), INTEGER_WIDTH, " ")


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
