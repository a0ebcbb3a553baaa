"""Column expressions for parsing CSV fields, detecting missing values and inferring types.

Quoting follows RFC 4180. A quote is special only at the start of a field, and backslashes are
always literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Tokens treated as missing values in CSV files. Matched exactly, whether quoted or not.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, stopping before the first with an unclosed quote."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def is_well_quoted(line: Column) -> Column:
    """Return whether every quoted field has a closing quote."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def closed_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed quote."""
    return F.when(is_well_quoted(line), split_fields(line))


def is_missing(field: Column) -> Column:
    """Return whether the field is null, empty or a missing-value token."""
    return F.coalesce(field.isin(*MISSING_TOKENS), F.lit(True))


def to_integer(field: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer; return null if it is invalid or overflows the type."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def to_decimal(field: Column, data_type: DataType | str = "double") -> Column:
    """Parse a number with an optional fraction and exponent; return null if it is invalid."""
    return F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast(data_type))


def to_type(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``; return null if it is missing or invalid."""
    if isinstance(data_type, IntegralType):
        return to_integer(field, data_type)
    if isinstance(data_type, FractionalType):
        return to_decimal(field, data_type)
    return F.when(~is_missing(field), field.try_cast(data_type))


def type_rank(field: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest matching type, or null if missing."""
    return (
        F.when(to_integer(field).isNotNull(), 0)
        .when(field.rlike(_DECIMAL_PATTERN), 1)
        .when(~is_missing(field), 2)
    )


def inferred_type(max_rank: Column) -> Column:
    """Return the type name for a column's maximum rank; all-missing columns default to double."""
    return F.coalesce(F.get(F.lit(list(INFERRED_TYPES)), max_rank), F.lit("double"))


def _unquote(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', n)
        for n in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
