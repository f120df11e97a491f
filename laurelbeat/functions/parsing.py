"""Strict parsers for string columns.

Spark's built-in casts are too permissive for dirty data: they accept ``yes`` as true and ``1d`` or ``Infinity`` as
numbers, yet reject ``2019.0`` as an integer. These parsers return null for invalid input and never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, trim, when
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegralType

from laurelbeat.functions.numbers import finite

# Missing-value markers written by spreadsheets and dataframe libraries.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return when(~text.isin("", *MISSING_TOKENS), text)


def parse_double(text: Column) -> Column:
    """Parse a decimal number as a double, allowing an exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def parse_integer(text: Column, integer_type: DataType | str = "int") -> Column:
    """Parse a decimal number and truncate it toward zero; null if out of range for ``integer_type``.

    The result is never converted through a double, which would lose precision on large row indexes.
    """
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = trim(text).try_cast("decimal(38,19)")
    return (
        when(text.rlike(_INTEGER), text.try_cast(integer_type))
        .when(~text.rlike(_DECIMAL), None)
        .when(magnitude < 1, 0)
        .when(~text.rlike("[eE]"), substring_index(text, ".", 1).try_cast(integer_type))
        .when(magnitude < 1e19, decimal_value.try_cast(integer_type))
    )


def parse_flag(value: Column, stored_as: DataType | None = None) -> Column:
    """Parse the exact strings ``True`` and ``False`` as booleans; anything else is null.

    If ``stored_as`` is a boolean type the value is returned unchanged. For integer types, 1 is true and 0 is false.
    """
    if isinstance(stored_as, BooleanType):
        return value
    true_value, false_value = (
        (1, 0) if isinstance(stored_as, IntegralType) else ("True", "False")
    )
    return when(value == true_value, True).when(value == false_value, False)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field according to its column's data type."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, BooleanType):
        return when(text.rlike(_BOOLEAN), text.try_cast(data_type))
    return null_if_missing(text)


def value_kind(text: Column) -> Column:
    """Infer the narrowest type of a CSV field: 'missing', 'integer', 'decimal', 'boolean' or 'text'."""
    return (
        when(null_if_missing(text).isNull(), "missing")
        .when(text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull(), "integer")
        .when(text.rlike(_DECIMAL), "decimal")
        .when(text.rlike(_BOOLEAN), "boolean")
        .otherwise("text")
    )
