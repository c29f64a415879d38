"""Extract numeric quantities from product specification text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    position,
    regexp_extract,
    replace,
    translate,
    upper,
)

# A maximal sequence of digits, dots and commas that starts and ends with a digit.
_NUMBER_PATTERN = r"(?<![0-9.,])[.,]*+([0-9][0-9.,]*+)(?<=[0-9])"
_SPACES_PATTERN = r"\p{Zs}*"
_MEMORY_PATTERN = rf"(?i){_NUMBER_PATTERN}{_SPACES_PATTERN}([MGT])B"
_BATTERY_CAPACITY_PATTERN = rf"(?i){_NUMBER_PATTERN}{_SPACES_PATTERN}mAh"


def gigabytes(text: Column | str) -> Column:
    """Extract the first MB, GB or TB value, in GB. A single dot or comma is a decimal separator."""
    number = replace(regexp_extract(text, _MEMORY_PATTERN, 1), lit(","), lit("."))
    amount = nullif(number, lit("")).try_cast("double")
    unit_exponent = (
        position(upper(regexp_extract(text, _MEMORY_PATTERN, 2)), lit("MGT")) - 2
    )
    return nullif(amount * F.pow(1024.0, unit_exponent), lit(float("inf")))


def milliamp_hours(text: Column | str) -> Column:
    """Extract the first mAh value, treating dots and commas as thousands separators."""
    digits = translate(regexp_extract(text, _BATTERY_CAPACITY_PATTERN, 1), ".,", "")
    return nullif(digits, lit("")).try_cast("int")
