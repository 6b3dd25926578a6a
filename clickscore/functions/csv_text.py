"""Column expressions for parsing the CSV dialect of click files.

Fields are comma-delimited. A double-quoted field may contain commas and doubled quotes but no line
break, so an unclosed quote corrupts one line rather than the rest of the file. Whitespace is not
trimmed, and a value is parsed only if it strictly matches the format of its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_QUOTED_FIELD = rf'\A"({_QUOTED_TEXT})"?'
_FIRST_LINE = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_LEADING_BREAKS = r"\A(?:\r?\n)*+"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def strip_bom(text: Column) -> Column:
    """Remove the leading byte-order mark that spreadsheet exports add."""
    return F.regexp_replace(text, r"\A\uFEFF", "")


def header_line(text: Column) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return F.regexp_extract(text, _FIRST_LINE, 1)


def header_line_no(text: Column) -> Column:
    """Return the header's 1-based line number."""
    return F.regexp_count(F.regexp_extract(text, _LEADING_BREAKS, 0), F.lit("\n")) + 1


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Lines without quotes use a plain split."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def column_names(header: Column) -> Column:
    """Parse the column names from a header line. An empty line yields an empty array."""
    names = F.transform(split_fields(header), unquote)
    return F.when(header != "", names).otherwise(F.array().cast("array<string>"))


def read_value(text: Column, data_type: DataType) -> Column:
    """Parse an integer or timestamp, returning null if it is malformed or out of range."""
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(_TIME), text.try_cast(data_type))
    # The cast rejects all invalid input except padding and a plus sign, so check only the ends.
    has_valid_ends = (
        (text >= "-") & (text < ":") & F.substring(text, -1, 1).between("0", "9")
    )
    return F.when(has_valid_ends, text.try_cast(data_type))


def read_value_leniently(text: Column, data_type: DataType) -> Column:
    """Like ``read_value``, but also accept padding, a plus sign, ``7.0`` and ISO 8601 timestamps."""
    return F.regexp_replace(text, r"(?<=[0-9])\.0*\s*\z", "").try_cast(data_type)


def is_decimal(text: Column) -> Column:
    return text.rlike(_DECIMAL)
