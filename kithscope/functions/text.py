"""Split, trim and cast the fields of comma-separated lines. Quotes are treated as literal characters."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

# All characters up to U+0020: space, tab and control characters. Excludes the non-breaking space.
TRIM_CHARS = "".join(map(chr, range(0x21)))

_TRAILING_COMMAS = r"(?<!,),++\z"
_DECIMAL = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"

# Spark's integer cast strips DEL along with padding, but DEL is not valid padding here.
_DELETE = "\x7f"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def trim_padding(text: Column | str) -> Column:
    """Strip leading and trailing padding. Trimming by a character set is slow, so check both ends first."""
    text = _to_column(text)
    is_unpadded = (text >= "!") & (substring(text.cast("binary"), -1, 1) > lit(b" "))
    return when(is_unpadded, text).otherwise(btrim(text, lit(TRIM_CHARS)))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label for comparison; return null if the result is empty."""
    return null_if_empty(lower(trim_padding(text)))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def split_fields(line: Column | str) -> Column:
    """Split a line into untrimmed fields, dropping a trailing carriage return and trailing empty fields."""
    line = _to_column(line)
    all_but_last_byte = substring(line.cast("binary"), 1, octet_length(line) - 1).cast(
        "string"
    )
    content = when(line.endswith("\r"), all_but_last_byte).otherwise(line)
    has_trailing_comma = line.endswith(",") | line.endswith(",\r")
    return split(
        when(
            has_trailing_comma, regexp_replace(content, _TRAILING_COMMAS, "")
        ).otherwise(content),
        ",",
    )


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and padding; return null if invalid or out of range for the type."""
    return when((text != "") & ~text.contains(_DELETE), text.try_cast(data_type))


def to_finite_double(text: Column) -> Column:
    """Parse a decimal number (padding, sign, fraction and exponent allowed); return null if invalid or non-finite."""
    value = when(text.rlike(_DECIMAL), text.try_cast("double"))
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def parse_field(
    fields: Column | str, index: int, data_type: DataType, *, trim_text: bool = True
) -> Column:
    """Parse the field at a zero-based index; return null if it is missing, empty or invalid for `data_type`."""
    field = get(fields, index)
    if isinstance(data_type, StringType):
        return null_if_empty(trim_padding(field) if trim_text else field)
    if isinstance(data_type, DoubleType):
        return to_finite_double(field)
    return to_integer(field, data_type)


def join_fields(columns: list[str], separator: str, *, escape: bool = False) -> Column:
    """Concatenate columns into a delimited line, writing nulls as empty fields.

    With `escape`, backslashes and separators in values are backslash-escaped. Tab separators, newlines and
    carriage returns are written as a backslash followed by t, n and r respectively.
    """
    fields = [coalesce(col(name).cast("string"), lit("")) for name in columns]
    for char in ("\\", separator, "\n", "\r") if escape else ():
        escaped = "\\" + {"\t": "t", "\n": "n", "\r": "r"}.get(char, char)
        fields = [replace(field, lit(char), lit(escaped)) for field in fields]
    return concat_ws(separator, *fields)
