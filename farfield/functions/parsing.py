"""Strict text parsing. Input is validated by regex because Spark casts also accept forms such as ``1.5d``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farfield.functions.geometry import all_within

# All quantifiers are possessive, which keeps matching linear on very long lines.
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_FIELD = rf"\s*+[+-]?+(?:{_DECIMAL}|(?i:nan|infinity|inf))\s*+"
_NUMBERS = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A\s*+[+-]?+[0-9]++\s*+\z"
_BLANK = r"\A\s*+\z"

OK = "ok"


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Spark would otherwise inline it into every filter on it."""
    return F.explode(F.array(expr))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a signed 64-bit decimal integer, returning null if it is invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_numbers(line: Column) -> Column:
    """Parse a line of comma-separated numbers into an array, returning null if it is malformed."""
    return F.when(line.rlike(_NUMBERS), F.split(line, ",").try_cast("array<double>"))


def validate_line(line: Column, numbers: Column, dims: int) -> Column:
    """Return ``ok`` if :func:`parse_numbers` produced ``dims`` valid coordinates, else the first rejection reason."""
    return (
        F.when((F.size(numbers) == dims) & all_within(numbers), OK)
        .when(line.isNull() | line.rlike(_BLANK), "blank")
        .when(F.size(F.split(line, ",")) != dims, "field_count")
        .when(~line.rlike(_NUMBERS), "not_a_number")
        .otherwise("out_of_range")
    )


def parse_json_number(document: Column, key: str) -> Column:
    """Extract the number at a top-level ``key``, returning null if there is none or the JSON is malformed."""
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # from_json ignores text after the first value; wrapping the input in an array makes that a parse error.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), document, F.lit(",0]"))) == 2
    )
    return F.when(
        is_single_value, F.from_json(document, f"`{key}` double", strict_options)[key]
    )
