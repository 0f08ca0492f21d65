"""Column expressions for splitting CSV records and validating and casting their fields.

Spark's CSV reader does not report which record was malformed or why, does not enforce string lengths, and ignores
extra fields after column pruning. These expressions support those checks while still running in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from streetloom.functions.geometry import is_finite
from streetloom.functions.times import TIME_PATTERN, parse_time_interval

# A quote opens a quoted field only at the start of the field, and is a literal anywhere else. The quantifiers are
# possessive, so matching long fields cannot overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_CONTENT}"?)?+[^,]*+)'
_QUOTED = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
_UNCLOSED = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
_FIELD_IN_FILE = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_FIRST_RECORD = rf"\A\x{{FEFF}}?+(?:\r?\n)*+({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"


def first_record(text: Column) -> Column:
    """Extract the first record of a file's text, without byte order mark or line ending; null if there is none."""
    return nullif(regexp_extract(text, _FIRST_RECORD, 1), lit(""))


def has_unclosed_quote(text: Column) -> Column:
    """Return true if the text, parsed from the start of a record, ends inside a quoted field."""
    return text.contains('"') & text.rlike(_UNCLOSED)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. An empty field becomes null, or an empty string if quoted."""

    def unquote(field: Column) -> Column:
        content, suffix = (regexp_extract(field, _QUOTED, group) for group in (1, 2))
        unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).when(field != "", field)

    quote_aware = regexp_extract_all(concat(lit(","), record), lit(_FIELD))
    return transform(
        when(record.contains('"'), quote_aware).otherwise(split(record, ",")), unquote
    )


def is_type_mismatch(field: Column, field_type: Column, max_length: Column) -> Column:
    """Return true if a field is invalid for its declared type. Null is valid for every type."""
    is_decimal = field.rlike(_DECIMAL)
    is_valid = (
        when(field.isNull(), True)
        .when(field_type == "text", max_length.isNull() | (length(field) <= max_length))
        .when(
            field_type == "int",
            field.rlike(_INTEGER) & field.try_cast("int").isNotNull(),
        )
        .when(field_type == "float", is_decimal & is_finite(field.try_cast("float")))
        .when(field_type == "double", is_decimal & is_finite(field.try_cast("double")))
        .otherwise(field.rlike(TIME_PATTERN))
    )
    return ~is_valid


def cast_field(field: Column, field_type: str) -> Column:
    """Cast a valid field to its declared type. Times become intervals since midnight."""
    if field_type == "text":
        return field
    return (
        parse_time_interval(field)
        if field_type == "time"
        else field.try_cast(field_type)
    )
